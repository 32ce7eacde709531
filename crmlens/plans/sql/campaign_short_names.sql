-- Display names of the hand-out campaigns.
WITH n AS (SELECT DISTINCT campaign_name FROM handouts WHERE campaign_name IS NOT NULL),
s AS (SELECT campaign_name, CASE WHEN length(replace(replace(replace(campaign_name, 'Org_KidClass_Tu-van-Demo_', ''), 'Org_KidClass_Tu-van_Demo_', ''), 'Org_KidClass_', '')) > 40
        THEN substring(replace(replace(replace(campaign_name, 'Org_KidClass_Tu-van-Demo_', ''), 'Org_KidClass_Tu-van_Demo_', ''), 'Org_KidClass_', ''), 1, 37) || '...'
        ELSE replace(replace(replace(campaign_name, 'Org_KidClass_Tu-van-Demo_', ''), 'Org_KidClass_Tu-van_Demo_', ''), 'Org_KidClass_', '') END AS short_name FROM n)
SELECT campaign_name, short_name, substring(short_name, 1, 35) AS matrix_label, substring(short_name, 1, 42) AS table_label
FROM s
