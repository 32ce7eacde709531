-- Per phone: distinct product groups, eligible orders, orders without group.
WITH eligible AS (
    SELECT o.*, pk.name AS pack, pk.product, pk.product_group, pk.product_name_sms
    FROM purchases o JOIN packages pk ON o.package_id = pk.id
    WHERE o.price > 0 AND pk.category_status = 1 AND pk.name NOT LIKE '%uni%'
)
SELECT phone, COUNT(DISTINCT product_group) AS groups, COUNT(*) AS orders,
    COUNT(*) FILTER (WHERE product_group IS NULL) AS null_group_orders
FROM eligible WHERE phone IS NOT NULL AND phone <> ''
GROUP BY phone
