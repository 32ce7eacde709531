-- Current version of every shipment over both snapshots.  Remaining ties are
-- broken by the content of the row, column by column, largest first.
SELECT deal_shipment_id, table_source, shipment_data_type, crm3_campaign_id, campaign_name, crm1_order_id, phone, contact_id, freeze_price, current_price, order_date, current_order_date, shipment_created_date, shipment_modified_date, close_deal_date, deal_shipment_stage, order_freeze_status, order_current_status, group_status, shipment_assigned_by_id, deal_sales_id, ship_code, username, crm1_package_id, is_contact_test, is_unique_order_id, crm1_updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY deal_shipment_id
        ORDER BY shipment_modified_date DESC NULLS LAST,
            (table_source = 'FACT_CRM_SHIPMENT_TODAY_INPUT') DESC NULLS LAST,
            crm1_updated_at DESC NULLS LAST,
            table_source DESC NULLS LAST, shipment_data_type DESC NULLS LAST, crm3_campaign_id DESC NULLS LAST, campaign_name DESC NULLS LAST, crm1_order_id DESC NULLS LAST, phone DESC NULLS LAST, contact_id DESC NULLS LAST, freeze_price DESC NULLS LAST, current_price DESC NULLS LAST, order_date DESC NULLS LAST, current_order_date DESC NULLS LAST, shipment_created_date DESC NULLS LAST, shipment_modified_date DESC NULLS LAST, close_deal_date DESC NULLS LAST, deal_shipment_stage DESC NULLS LAST, order_freeze_status DESC NULLS LAST, order_current_status DESC NULLS LAST, group_status DESC NULLS LAST, shipment_assigned_by_id DESC NULLS LAST, deal_sales_id DESC NULLS LAST, ship_code DESC NULLS LAST, username DESC NULLS LAST, crm1_package_id DESC NULLS LAST, is_contact_test DESC NULLS LAST, is_unique_order_id DESC NULLS LAST, crm1_updated_at DESC NULLS LAST
    ) AS rn
    FROM shipments
)
WHERE rn = 1
