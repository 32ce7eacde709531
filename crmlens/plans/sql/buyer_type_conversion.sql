WITH orders AS (
    SELECT o.phone, o.order_date, p.product_group
    FROM purchases o JOIN packages p ON p.id = o.package_id
    WHERE o.price > 0 AND p.category_status = 1 AND p.name NOT LIKE '%uni%' AND o.phone <> ''
), given AS (
    SELECT row_number() OVER () AS n, phone, ngay_chia, campaign_name FROM handouts WHERE ngay_chia IS NOT NULL
), typed AS (
    SELECT g.n, count(o.phone) AS earlier, count(DISTINCT o.product_group) AS groups
    FROM given g LEFT JOIN orders o ON o.phone = g.phone AND o.order_date < g.ngay_chia
    GROUP BY g.n
), won AS (
    SELECT DISTINCT g.n
    FROM given g JOIN won_orders w ON w.phone = g.phone AND w.phone <> ''
     AND w.current_order_date >= g.ngay_chia AND w.current_order_date < g.ngay_chia + INTERVAL 21 DAY
)
SELECT campaign_name,
       CASE WHEN earlier = 0 THEN 'nobuy' WHEN groups >= 2 THEN 'isbuy_2sp' ELSE 'isbuy' END AS buyer_type,
       count(*) AS handouts,
       count(won.n) AS converted,
       count(won.n) / count(*) * 100 AS rate
FROM given JOIN typed USING (n) LEFT JOIN won USING (n)
GROUP BY ALL
