WITH funnel AS (
    SELECT id, stage_id FROM deals WHERE category_id = 11
), moves AS (
    SELECT f.id AS deal, h.created_time AS t, 0 AS last, h.id AS n, h.stage_id
    FROM funnel f JOIN stage_history h ON h.owner_id = f.id WHERE h.created_time IS NOT NULL
    UNION ALL
    SELECT f.id, m.moved_time, 1, 0, f.stage_id FROM funnel f JOIN deal_last_moves m ON m.deal_id = f.id WHERE m.moved_time IS NOT NULL
), ordered AS (
    SELECT deal, stage_id, t::DATE AS since, lead(t::DATE) OVER (PARTITION BY deal ORDER BY t, last, n) AS until FROM moves
), calendar AS (
    SELECT unnest(generate_series(min(t)::DATE, max(t)::DATE, INTERVAL 1 DAY))::DATE AS day FROM moves
)
SELECT c.day, s.id AS stage, s.name AS stage_name, s.sort, count(*) AS deals
FROM calendar c
JOIN ordered o ON o.since <= c.day AND (o.until > c.day OR o.until IS NULL)
JOIN crm_stages s ON s.status_id = o.stage_id AND s.category_id = 11 AND s.entity_id LIKE 'DEAL_STAGE%'
GROUP BY ALL
