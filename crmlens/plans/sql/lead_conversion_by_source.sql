-- Leads per source and campaign group, and how many are linked to a deal that
-- reached funnel levels 5 and 8.
WITH dim AS (SELECT * FROM crm_stages WHERE category_id = 11 AND entity_id LIKE 'DEAL_STAGE%'),
moves AS (
    SELECT d.id, dim.sort, h.created_time
    FROM deals d
    JOIN stage_history h ON h.owner_id = d.id
    JOIN dim ON h.stage_id = dim.status_id AND d.category_id = dim.category_id
    WHERE dim.sort BETWEEN 20 AND 100
),
per_deal AS (
    SELECT id,
        MIN(CASE WHEN sort >= 70 THEN created_time END) AS l5,
        MIN(CASE WHEN sort >= 100 THEN created_time END) AS l8
    FROM moves GROUP BY id
),
rows AS (
    SELECT l.source_id, c.camp_level2, d.id AS deal_id, p.l5, p.l8
    FROM leads l
    LEFT JOIN campaigns c ON c.id = l.uf_campaign_code
    LEFT JOIN deals d ON d.id = l.uf_crm_link_new_deal
    LEFT JOIN per_deal p ON p.id = d.id
)
SELECT source_id, camp_level2, COUNT(*) AS leads, COUNT(deal_id) AS with_deal,
    COUNT(l5) AS deal_l5, COUNT(l8) AS deal_l8,
    COUNT(deal_id) / COUNT(*) * 100 AS deal_pct, COUNT(l8) / COUNT(*) * 100 AS won_pct
FROM rows GROUP BY 1, 2
