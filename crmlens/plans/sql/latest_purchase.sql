-- Per phone, the group of the latest eligible order and its alphabetical position.
WITH eligible AS (
    SELECT o.*, pk.name AS pack, pk.product, pk.product_group, pk.product_name_sms
    FROM purchases o JOIN packages pk ON o.package_id = pk.id
    WHERE o.price > 0 AND pk.category_status = 1 AND pk.name NOT LIKE '%uni%'
),
purchase_ranks AS (
    SELECT id, phone, product_group, order_date,
        CAST(dense_rank() OVER (PARTITION BY phone ORDER BY product_group ASC NULLS LAST) AS BIGINT) AS lan_mua,
        CAST(row_number() OVER (PARTITION BY phone ORDER BY order_date DESC NULLS FIRST, id DESC) AS BIGINT) AS rnk
    FROM eligible WHERE phone IS NOT NULL AND phone <> ''
),
latest_purchase AS (SELECT phone, lan_mua, product_group FROM purchase_ranks WHERE rnk = 1)
SELECT phone, lan_mua, product_group FROM latest_purchase
