-- Hand-outs per sales login and how many converted within 21 days.
WITH h AS (
    SELECT *, row_number() OVER () AS hid FROM handouts WHERE ngay_chia IS NOT NULL
),
o AS (
    SELECT phone, campaign, current_order_date FROM won_orders
    WHERE current_order_date IS NOT NULL AND phone IS NOT NULL AND phone <> '' AND campaign IS NOT NULL
),
nx AS (
    SELECT h.hid, MIN(o.current_order_date) AS nxt
    FROM h JOIN o ON o.phone = h.phone AND o.campaign = h.campaign_name AND o.current_order_date >= h.ngay_chia
    GROUP BY h.hid
)
SELECT sale_login, COUNT(*) AS handouts, COUNT(DISTINCT campaign_name) AS campaigns,
    COUNT(*) FILTER (WHERE nxt < ngay_chia + INTERVAL 21 DAY) AS converted,
    COUNT(*) FILTER (WHERE nxt < ngay_chia + INTERVAL 21 DAY) / COUNT(*) * 100 AS rate
FROM h LEFT JOIN nx USING (hid)
GROUP BY 1
