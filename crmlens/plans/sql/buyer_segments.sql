-- Buyer type, trimmed product and product key per buying phone.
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
latest_purchase AS (SELECT phone, lan_mua, product_group FROM purchase_ranks WHERE rnk = 1),
b AS (
    SELECT phone, CASE WHEN lan_mua >= 2 THEN 'isbuy_2sp' WHEN lan_mua = 1 THEN 'isbuy' ELSE 'nobuy' END AS buyer_type,
        CASE WHEN lan_mua = 1 THEN regexp_replace(product_group, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS product
    FROM latest_purchase
)
SELECT phone, buyer_type, product,
    CASE WHEN contains(lower(product), 'edu') THEN 'Edu'
         WHEN contains(lower(product), 'babi') THEN 'Babi'
         WHEN contains(lower(product), 'tutor') THEN 'Tutor' END AS product_key
FROM b
