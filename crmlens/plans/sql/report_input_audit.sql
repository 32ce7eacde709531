-- Rows, undated rows, rows without campaign, repeated rows and date span per sheet.
SELECT 'handouts' AS sheet, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ngay_chia IS NULL) AS undated,
    COUNT(*) FILTER (WHERE campaign_name IS NULL) AS null_campaign,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM handouts)) AS repeated,
    CAST(MIN(ngay_chia) AS DATE) AS first_day, CAST(MAX(ngay_chia) AS DATE) AS last_day
FROM handouts
UNION ALL
SELECT 'won_orders', COUNT(*), COUNT(*) FILTER (WHERE current_order_date IS NULL),
    COUNT(*) FILTER (WHERE campaign IS NULL),
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM won_orders)),
    CAST(MIN(current_order_date) AS DATE), CAST(MAX(current_order_date) AS DATE)
FROM won_orders
