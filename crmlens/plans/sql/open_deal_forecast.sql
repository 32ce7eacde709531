WITH stages AS (
    SELECT status_id, max(sort) AS sort FROM crm_stages WHERE category_id = 11 AND entity_id LIKE 'DEAL_STAGE%' GROUP BY status_id
), funnel AS (
    SELECT d.*, s.sort FROM deals d JOIN stages s ON s.status_id = d.stage_id WHERE d.category_id = 11
), rates AS (
    SELECT s.status_id, count(DISTINCT f.id) FILTER (WHERE f.sort = 100) / count(DISTINCT f.id) * 100 AS win_rate
    FROM stages s JOIN stage_history h ON h.stage_id = s.status_id JOIN funnel f ON f.id = h.owner_id
    WHERE f.sort >= 100 GROUP BY s.status_id
), counts AS (
    SELECT c.camp_level2, f.stage_id, f.sort, count(*) AS deals, sum(coalesce(f.opportunity, 0)) AS value
    FROM funnel f LEFT JOIN campaigns c ON c.id = f.uf_crm_campaign_code
    WHERE f.sort < 100 GROUP BY ALL
)
SELECT camp_level2, stage_id, sort, deals, value, win_rate, deals * win_rate / 100 AS expected_orders, value * win_rate / 100 AS expected_value
FROM counts LEFT JOIN rates ON rates.status_id = counts.stage_id
