-- Report weeks (weeks with hand-outs) with labels and positions.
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
totals AS (SELECT (SELECT COUNT(*) FROM l5) AS t5, (SELECT COUNT(*) FROM l8) AS t8),
wa AS (SELECT week_start, COUNT(*) AS n FROM l5 GROUP BY 1),
wb AS (SELECT week_start, COUNT(*) AS n FROM l8 GROUP BY 1),
weekly AS (
    SELECT wa.week_start, strftime(wa.week_start, '%d/%m') AS week_label,
        CAST(row_number() OVER (ORDER BY wa.week_start) AS BIGINT) AS week_no,
        wa.n AS l5, COALESCE(wb.n, 0) AS l8, COALESCE(wb.n, 0) / wa.n * 100 AS tlc
    FROM wa LEFT JOIN wb USING (week_start)
)
SELECT week_start, week_label, week_no FROM weekly
