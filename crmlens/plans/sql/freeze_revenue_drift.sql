-- Latest frozen version of each shipment beside its latest version of all; the same-day source sorts last.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY deal_shipment_id ORDER BY shipment_modified_date DESC NULLS LAST, table_source DESC, crm1_updated_at DESC NULLS LAST, freeze_price DESC NULLS LAST,
        current_price DESC NULLS LAST, order_current_status DESC NULLS LAST, crm3_campaign_id DESC NULLS LAST, order_date DESC NULLS LAST) AS n,
        row_number() OVER (PARTITION BY deal_shipment_id, table_source ORDER BY shipment_modified_date DESC NULLS LAST, table_source DESC, crm1_updated_at DESC NULLS LAST, freeze_price DESC NULLS LAST,
        current_price DESC NULLS LAST, order_current_status DESC NULLS LAST, crm3_campaign_id DESC NULLS LAST, order_date DESC NULLS LAST) AS own
    FROM shipments
)
SELECT camp_level2, date_trunc('month', f.order_date)::DATE AS order_month, c.order_current_status AS status,
    COUNT(*) AS shipments, SUM(f.freeze_price) AS frozen_total, SUM(COALESCE(c.current_price, 0)) AS current_total
FROM v f JOIN v c ON c.deal_shipment_id = f.deal_shipment_id AND c.n = 1
LEFT JOIN campaigns g ON g.id = f.crm3_campaign_id
WHERE f.own = 1 AND f.table_source = 'FACT_CRM_SHIPMENT_FREEZE' AND f.freeze_price > 0
GROUP BY 1, 2, 3
