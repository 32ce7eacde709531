-- Paid shipment rows and distinct shipments per snapshot and frozen-order status.
SELECT table_source,
    CASE WHEN order_date = current_order_date THEN '1.Đóng băng unique' ELSE '2.Đóng băng trùng' END AS freeze_label,
    COUNT(*) AS n, COUNT(DISTINCT deal_shipment_id) AS shipments
FROM shipments WHERE freeze_price > 0
GROUP BY 1, 2
