-- Paid shipments of the demo campaign with deal and lead links, as phone and date.
WITH paid AS (
    SELECT s.* FROM shipments s
    JOIN campaigns c ON c.id = s.crm3_campaign_id
        AND c.camp_level2 = '1.3 KidClass - DEMO CTV' AND c.campaign_name = 'Org_KidClass_TU_Demo_Team_C_c1'
    WHERE s.freeze_price > 0
),
linked AS (
    SELECT s.*, d.id AS deal_id, d.uf_crm_utm_content, l.id AS lead_id, l.assigned_by_id
    FROM paid s
    LEFT JOIN deals d ON d.uf_crm_link_deal_shipment = s.deal_shipment_id
    LEFT JOIN leads l ON l.uf_crm_link_new_deal = d.id
)
SELECT regexp_replace(phone, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS phone, current_order_date FROM linked
