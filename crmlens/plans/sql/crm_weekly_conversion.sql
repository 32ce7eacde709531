-- Deals reaching level 5 per week and how many of them reached level 8.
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
        MIN(CASE WHEN sort >= 30 THEN created_time END) AS l1,
        MIN(CASE WHEN sort >= 40 THEN created_time END) AS l2,
        MIN(CASE WHEN sort >= 50 THEN created_time END) AS l3,
        MIN(CASE WHEN sort >= 60 THEN created_time END) AS l4,
        MIN(CASE WHEN sort >= 70 THEN created_time END) AS l5,
        MIN(CASE WHEN sort >= 80 THEN created_time END) AS l6,
        MIN(CASE WHEN sort >= 90 THEN created_time END) AS l7,
        MIN(CASE WHEN sort >= 100 THEN created_time END) AS l8,
        MAX(sort) AS max_deal_stage_sort
    FROM moves GROUP BY id
)
SELECT CAST(date_trunc('week', l5) AS DATE) AS week_start,
    COUNT(*) AS deals_l5, COUNT(l8) AS deals_l8, COUNT(l8) / COUNT(*) * 100 AS tlc
FROM per_deal WHERE l5 IS NOT NULL
GROUP BY 1
