-- Product groups in the order in which each phone first bought them, as pairs of neighbours.
WITH o AS (
    SELECT phone, product_group AS g, MIN(order_date) AS t
    FROM purchases p JOIN packages k ON k.id = p.package_id
    WHERE price > 0 AND order_date IS NOT NULL AND phone <> '' AND category_status = 1
        AND product_group IS NOT NULL AND k.name NOT LIKE '%uni%'
    GROUP BY 1, 2
),
s AS (
    SELECT g AS from_group, lead(g) OVER w AS next_group, (epoch_us(lead(t) OVER w) - epoch_us(t)) / 8.64e10 AS days
    FROM o WINDOW w AS (PARTITION BY phone ORDER BY t, g)
)
SELECT from_group, next_group, COUNT(*) AS phones, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_group) * 100 AS share,
    AVG(days) AS mean_days
FROM s GROUP BY 1, 2
