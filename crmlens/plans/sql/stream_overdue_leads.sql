SELECT l.id AS lead_id, l.uf_crm_distributor, l.uf_distributed_date, l.uf_distributed_date + INTERVAL 24 HOUR AS deadline
FROM leads l
WHERE l.uf_distributed_date + INTERVAL 24 HOUR <= (SELECT max(start_time) FROM calls)
  AND NOT EXISTS (
    SELECT 1 FROM calls c
    WHERE c.lead_id = l.id AND c.direction = 'OUT'
      AND c.start_time >= l.uf_distributed_date AND c.start_time < l.uf_distributed_date + INTERVAL 24 HOUR
  )
