-- The weekly hand-out share matrix as printed cells.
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
named AS (SELECT * FROM l5 WHERE campaign IS NOT NULL),
mw AS (SELECT DISTINCT week_start FROM named),
nc AS (SELECT DISTINCT campaign FROM named),
cnt AS (SELECT campaign, week_start, COUNT(*) AS n FROM named GROUP BY 1, 2),
wt AS (SELECT week_start, COUNT(*) AS n FROM named GROUP BY 1),
s AS (
    SELECT g.campaign, g.week_start, COALESCE(cnt.n, 0) AS l5, COALESCE(cnt.n, 0) / wt.n * 100 AS share
    FROM (SELECT nc.campaign, mw.week_start FROM nc CROSS JOIN mw) g
    LEFT JOIN cnt ON cnt.campaign = g.campaign AND cnt.week_start = g.week_start
    JOIN wt ON wt.week_start = g.week_start
),
m AS (SELECT campaign, AVG(share) AS mean_share FROM s GROUP BY 1),
r AS (SELECT campaign, mean_share, CAST(row_number() OVER (ORDER BY round(mean_share, 9) DESC, campaign) AS BIGINT) AS rank_mean FROM m),
mix AS (
    SELECT s.campaign AS campaign_name, s.week_start, s.l5, s.share, r.mean_share, r.rank_mean
    FROM s JOIN r ON r.campaign = s.campaign
)
SELECT rank_mean, week_start, substring(CASE WHEN length(replace(replace(replace(campaign_name, 'Org_KidClass_Tu-van-Demo_', ''), 'Org_KidClass_Tu-van_Demo_', ''), 'Org_KidClass_', '')) > 40
        THEN substring(replace(replace(replace(campaign_name, 'Org_KidClass_Tu-van-Demo_', ''), 'Org_KidClass_Tu-van_Demo_', ''), 'Org_KidClass_', ''), 1, 37) || '...'
        ELSE replace(replace(replace(campaign_name, 'Org_KidClass_Tu-van-Demo_', ''), 'Org_KidClass_Tu-van_Demo_', ''), 'Org_KidClass_', '') END, 1, 35) AS label,
    CASE WHEN share = 0 THEN '-' ELSE printf('%.1f', share) END AS cell, printf('%.1f', mean_share) AS mean_text
FROM mix
