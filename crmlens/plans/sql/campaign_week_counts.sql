-- Base counts of hand-outs (L5) and won orders (L8) per campaign and week.
WITH l5 AS (
    SELECT campaign_name AS campaign, CAST(date_trunc('week', ngay_chia) AS DATE) AS week_start
    FROM handouts WHERE ngay_chia IS NOT NULL
),
l8 AS (
    SELECT campaign, CAST(date_trunc('week', current_order_date) AS DATE) AS week_start
    FROM won_orders WHERE current_order_date IS NOT NULL
),
weeks AS (SELECT DISTINCT week_start FROM l5),
camps AS (SELECT DISTINCT campaign FROM l5),
totals AS (SELECT (SELECT COUNT(*) FROM l5) AS t5, (SELECT COUNT(*) FROM l8) AS t8)
SELECT 'L5' AS sheet, campaign, week_start, COUNT(*) AS n FROM l5 GROUP BY 2, 3
UNION ALL
SELECT 'L8' AS sheet, campaign, week_start, COUNT(*) AS n FROM l8 GROUP BY 2, 3
