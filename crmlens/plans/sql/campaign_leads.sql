-- Leads of the demo campaign group with phones and recency rank per phone.
SELECT l.id, l.full_name, l.date_create, l.status_id,
    CAST(row_number() OVER (PARTITION BY p.phone ORDER BY l.date_create DESC, l.id DESC) AS BIGINT) AS rnk,
    c.camp_level2, c.camp_level3, c.campaign_name, p.phone,
    l.uf_crm_l_sub_status, l.uf_crm_l_ly_do_that_bai, l.uf_campaign_code, l.uf_crm_distributor,
    l.uf_crm_so_lan_goi_ra, l.uf_distributed_date, l.uf_crm_student_class AS lop
FROM leads l
JOIN campaigns c ON c.id = l.uf_campaign_code AND c.camp_level2 = '1.3 KidClass - DEMO CTV'
LEFT JOIN (
    SELECT element_id, NULLIF(value, '') AS phone FROM contact_phones
    WHERE entity_id = 'LEAD' AND type_id = 'PHONE'
) p ON p.element_id = l.id
