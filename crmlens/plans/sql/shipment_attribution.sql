-- Paid shipment versions attributed to campaign, basket, deal, lead and owner.
WITH paid AS (SELECT * FROM shipments WHERE freeze_price > 0),
linked AS (
    SELECT s.*, d.id AS deal_id, d.uf_crm_utm_content, l.id AS lead_id, l.assigned_by_id
    FROM paid s
    LEFT JOIN deals d ON d.uf_crm_link_deal_shipment = s.deal_shipment_id
    LEFT JOIN leads l ON l.uf_crm_link_new_deal = d.id
)
SELECT k.deal_shipment_id, k.table_source, k.crm3_campaign_id, c.camp_level2, c.campaign_name, k.phone,
    k.order_date, k.current_order_date, o.group_id, k.deal_id, k.uf_crm_utm_content, k.lead_id, k.assigned_by_id,
    CASE WHEN k.order_date = k.current_order_date THEN '1.Đóng băng unique' ELSE '2.Đóng băng trùng' END AS freeze_label
FROM linked k
LEFT JOIN campaigns c ON c.id = k.crm3_campaign_id
LEFT JOIN purchases o ON o.id = k.crm1_order_id
