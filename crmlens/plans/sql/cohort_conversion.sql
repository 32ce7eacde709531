-- Hand-outs per (week, campaign) converting within 7, 14 and 21 days.
WITH h AS (
    SELECT *, CAST(date_trunc('week', ngay_chia) AS DATE) AS week_start, row_number() OVER () AS hid
    FROM handouts WHERE ngay_chia IS NOT NULL
),
o AS (
    SELECT phone, campaign, current_order_date FROM won_orders
    WHERE current_order_date IS NOT NULL AND phone IS NOT NULL AND phone <> '' AND campaign IS NOT NULL
),
nx AS (
    SELECT h.hid, MIN(o.current_order_date) AS nxt
    FROM h JOIN o ON o.phone = h.phone AND o.campaign = h.campaign_name AND o.current_order_date >= h.ngay_chia
    GROUP BY h.hid
),
c AS (
    SELECT week_start, campaign_name, COUNT(*) AS handouts,
        COUNT(*) FILTER (WHERE nxt < ngay_chia + INTERVAL 7 DAY) AS conv_7,
        COUNT(*) FILTER (WHERE nxt < ngay_chia + INTERVAL 14 DAY) AS conv_14,
        COUNT(*) FILTER (WHERE nxt < ngay_chia + INTERVAL 21 DAY) AS conv_21
    FROM h LEFT JOIN nx USING (hid)
    GROUP BY 1, 2
)
SELECT *, conv_7 / handouts * 100 AS rate_7, conv_14 / handouts * 100 AS rate_14, conv_21 / handouts * 100 AS rate_21
FROM c
