-- Hand-outs, won orders, conversion and shares per report campaign.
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
c5 AS (SELECT campaign, COUNT(*) AS n FROM l5 WHERE campaign IS NOT NULL GROUP BY 1),
c8 AS (SELECT campaign, COUNT(*) AS n FROM l8 WHERE campaign IS NOT NULL GROUP BY 1),
x AS (
    SELECT camps.campaign, COALESCE(c5.n, 0) AS l5, COALESCE(c8.n, 0) AS l8
    FROM camps LEFT JOIN c5 ON c5.campaign = camps.campaign LEFT JOIN c8 ON c8.campaign = camps.campaign
),
camp_conv AS (
    SELECT campaign AS campaign_name, l5, l8,
        CASE WHEN l5 > 0 THEN l8 / l5 * 100 ELSE 0.0 END AS tlc,
        CASE WHEN t5 > 0 THEN l5 / t5 * 100 END AS pct_l5,
        CASE WHEN t8 > 0 THEN l8 / t8 * 100 END AS pct_l8,
        CAST(row_number() OVER (ORDER BY l5 DESC, campaign ASC NULLS LAST) AS BIGINT) AS rank_l5
    FROM x, totals
)
SELECT * FROM camp_conv
