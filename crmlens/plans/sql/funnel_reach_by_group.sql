-- Funnel deals per campaign group reaching each level.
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
),
g AS (
    SELECT c.camp_level2 AS camp_level2, COUNT(*) AS n,
        COUNT(l1) AS r1, COUNT(l2) AS r2, COUNT(l3) AS r3, COUNT(l4) AS r4,
        COUNT(l5) AS r5, COUNT(l6) AS r6, COUNT(l7) AS r7, COUNT(l8) AS r8
    FROM per_deal p JOIN deals d ON d.id = p.id
    LEFT JOIN campaigns c ON c.id = d.uf_crm_campaign_code
    GROUP BY 1
),
levels AS (SELECT range AS level FROM range(1, 9))
SELECT camp_level2, CAST(level AS BIGINT) AS level, n AS deals_counted,
    CASE level WHEN 1 THEN r1 WHEN 2 THEN r2 WHEN 3 THEN r3 WHEN 4 THEN r4
               WHEN 5 THEN r5 WHEN 6 THEN r6 WHEN 7 THEN r7 ELSE r8 END AS deals,
    CASE level WHEN 1 THEN r1 WHEN 2 THEN r2 WHEN 3 THEN r3 WHEN 4 THEN r4
               WHEN 5 THEN r5 WHEN 6 THEN r6 WHEN 7 THEN r7 ELSE r8 END / n * 100 AS reach_pct
FROM g CROSS JOIN levels
