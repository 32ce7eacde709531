-- Report headline totals and first and last report week.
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
SELECT t5 AS total_l5, t8 AS total_l8, CASE WHEN t5 > 0 THEN t8 / t5 * 100 END AS tlc_total,
    (SELECT MIN(week_start) FROM l5) AS first_week, (SELECT MAX(week_start) FROM l5) AS last_week,
    strftime((SELECT MIN(week_start) FROM l5), '%d/%m') AS first_label,
    strftime((SELECT MAX(week_start) FROM l5), '%d/%m') AS last_label
FROM totals
