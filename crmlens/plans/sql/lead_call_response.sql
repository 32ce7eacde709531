-- First outbound call of distributed leads, and deals of promptly called ones against the others.
WITH f AS (
    SELECT l.id, l.uf_crm_distributor, l.uf_crm_link_new_deal IS NOT NULL AS deal,
        (epoch_us(MIN(c.start_time)) - epoch_us(l.uf_distributed_date)) / 3.6e9 AS hours
    FROM leads l LEFT JOIN calls c ON c.lead_id = l.id AND c.direction = 'OUT' AND c.start_time >= l.uf_distributed_date
    WHERE l.uf_distributed_date IS NOT NULL
    GROUP BY l.id, l.uf_crm_distributor, l.uf_crm_link_new_deal, l.uf_distributed_date
),
n AS (
    SELECT uf_crm_distributor, COUNT(*) AS leads, COUNT(hours) AS called, COUNT(*) FILTER (WHERE hours < 24) AS called_24h,
        quantile_disc(hours, 0.5) AS median_hours, COUNT(*) FILTER (WHERE hours < 24 AND deal) AS deals_24h,
        COUNT(*) FILTER (WHERE (hours IS NULL OR hours >= 24) AND deal) AS deals_other
    FROM f GROUP BY 1
)
SELECT *, CASE WHEN called_24h > 0 THEN deals_24h / called_24h * 100 ELSE 0 END AS rate_24h,
    CASE WHEN leads > called_24h THEN deals_other / (leads - called_24h) * 100 ELSE 0 END AS rate_other
FROM n
