-- Per phone, the furthest stage name of its newest funnel deal.
WITH dim AS (SELECT * FROM crm_stages WHERE category_id = 11 AND entity_id LIKE 'DEAL_STAGE%'),
moves AS (
    SELECT d.id, dim.sort, h.created_time
    FROM deals d
    JOIN stage_history h ON h.owner_id = d.id
    JOIN dim ON h.stage_id = dim.status_id AND d.category_id = dim.category_id
    WHERE dim.sort BETWEEN 20 AND 100
),
furthest AS (SELECT id, MAX(sort) AS ms FROM moves GROUP BY id),
phones AS (
    SELECT DISTINCT element_id, value AS phone FROM contact_phones
    WHERE entity_id = 'CONTACT' AND type_id = 'PHONE' AND value IS NOT NULL AND value <> ''
),
pairs AS (
    SELECT ph.phone, f.id, CAST(d.date_create AS DATE) AS day, f.ms
    FROM furthest f JOIN deals d ON d.id = f.id JOIN phones ph ON ph.element_id = d.contact_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY day DESC, id DESC) AS rn FROM pairs),
names AS (SELECT sort, MIN(name) AS stage_name FROM dim GROUP BY sort),
latest_deal_stage AS (
    SELECT r.phone, n.stage_name FROM ranked r LEFT JOIN names n ON n.sort = r.ms WHERE rn = 1
)
SELECT phone, stage_name FROM latest_deal_stage
