-- Eligible orders with package and category, repeated per campaign of the same name.
WITH eligible AS (
    SELECT o.*, pk.name AS pack, pk.product, pk.product_group, pk.product_name_sms
    FROM purchases o JOIN packages pk ON o.package_id = pk.id
    WHERE o.price > 0 AND pk.category_status = 1 AND pk.name NOT LIKE '%uni%'
)
SELECT e.id, e.phone, CAST(month(e.order_date) AS BIGINT) AS m, e.order_date AS ngay_ban, e.campaign_name,
    e.pack, e.customer_name, e.price, e.product, e.product_group, e.product_name_sms,
    e.crm_contact_id, e.crm_children_id
FROM eligible e LEFT JOIN campaigns c ON c.campaign_name = e.campaign_name
