-- Pearson correlation of the weekly non-buyer share and conversion rate, with verdict.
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
wa AS (SELECT week_start, COUNT(*) AS n, COUNT(*) FILTER (WHERE contains(lower(campaign), 'nobuy')) AS nb FROM l5 GROUP BY 1),
wb AS (SELECT week_start, COUNT(*) AS n FROM l8 GROUP BY 1),
wss AS (
    SELECT wa.week_start, wa.n AS l5, wa.nb AS nobuy_l5, wa.nb / wa.n * 100 AS nobuy_pct,
        COALESCE(wb.n, 0) AS l8, COALESCE(wb.n, 0) / wa.n * 100 AS tlc
    FROM wa LEFT JOIN wb USING (week_start)
),
st AS (
    SELECT COUNT(*) AS weeks, covar_pop(nobuy_pct, tlc) AS cv, stddev_pop(nobuy_pct) AS sx, stddev_pop(tlc) AS sy
    FROM wss
),
c AS (
    SELECT weeks, CASE WHEN weeks < 2 THEN 0.0 WHEN sx * sy = 0 THEN NULL ELSE cv / (sx * sy) END AS corr FROM st
)
SELECT weeks, corr,
    CASE WHEN corr IS NULL THEN 'undefined' WHEN abs(corr) < 0.1 THEN 'none'
         WHEN corr < 0 THEN 'negative' ELSE 'positive' END AS verdict
FROM c
