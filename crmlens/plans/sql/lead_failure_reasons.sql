-- Failed leads per campaign group and failure reason as stored.
SELECT c.camp_level2, l.uf_crm_l_ly_do_that_bai AS reason, COUNT(*) AS leads,
    COUNT(l.uf_crm_link_new_deal) AS with_deal, CAST(SUM(l.uf_crm_so_lan_goi_ra) AS BIGINT) AS calls
FROM leads l LEFT JOIN campaigns c ON c.id = l.uf_campaign_code
WHERE l.uf_crm_l_ly_do_that_bai IS NOT NULL
GROUP BY 1, 2
