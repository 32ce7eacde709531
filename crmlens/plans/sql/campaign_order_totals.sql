-- Won orders per report campaign within report weeks.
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
ga AS (SELECT campaign, week_start, COUNT(*) AS n FROM l5 GROUP BY 1, 2),
gb AS (SELECT campaign, week_start, COUNT(*) AS n FROM l8 GROUP BY 1, 2),
grid AS (
    SELECT g.campaign AS campaign_name, g.week_start,
        COALESCE(ga.n, 0) AS l5, COALESCE(gb.n, 0) AS l8,
        CASE WHEN COALESCE(ga.n, 0) > 0 THEN COALESCE(gb.n, 0) / ga.n * 100 ELSE 0.0 END AS tlc,
        CAST(dense_rank() OVER (ORDER BY g.week_start) AS BIGINT) AS week_no
    FROM (SELECT camps.campaign, weeks.week_start FROM camps CROSS JOIN weeks) g
    LEFT JOIN ga ON ga.campaign = g.campaign AND ga.week_start = g.week_start
    LEFT JOIN gb ON gb.campaign = g.campaign AND gb.week_start = g.week_start
),
rate_rank AS (
    SELECT campaign_name, SUM(tlc) AS rate_sum,
        CAST(row_number() OVER (ORDER BY round(SUM(tlc), 9) DESC, campaign_name ASC NULLS LAST) AS BIGINT) AS rank_rate
    FROM grid GROUP BY campaign_name
),
order_totals AS (
    SELECT campaign_name, CAST(SUM(l8) AS BIGINT) AS total_l8,
        CAST(row_number() OVER (ORDER BY SUM(l8) DESC, campaign_name ASC NULLS LAST) AS BIGINT) AS rank_total
    FROM grid GROUP BY campaign_name
)
SELECT campaign_name, total_l8, rank_total FROM order_totals
