-- The latest hand-out of the same phone at or before each won order.
WITH o AS (SELECT *, row_number() OVER () AS n FROM won_orders),
t AS (
    SELECT o.*, h.campaign_name, h.ngay_chia,
        row_number() OVER (PARTITION BY n ORDER BY h.ngay_chia DESC NULLS LAST, h.campaign_name DESC) AS k
    FROM o LEFT JOIN handouts h ON h.phone = o.phone AND h.phone <> '' AND h.campaign_name IS NOT NULL
        AND h.ngay_chia <= o.current_order_date
)
SELECT campaign, campaign_name AS last_campaign, COUNT(*) AS orders, SUM(COALESCE(price, 0)) AS revenue,
    AVG((epoch_us(current_order_date) - epoch_us(ngay_chia)) / 8.64e10) AS mean_days
FROM t WHERE k = 1 GROUP BY 1, 2
