WITH stages AS (
    SELECT status_id, sort FROM crm_stages WHERE category_id = 11 AND entity_id LIKE 'DEAL_STAGE%' AND sort BETWEEN 20 AND 100
), moves AS (
    SELECT d.id, d.date_create, c.camp_level2, h.created_time, s.sort
    FROM deals d JOIN stage_history h ON h.owner_id = d.id JOIN stages s ON s.status_id = h.stage_id
    LEFT JOIN campaigns c ON c.id = d.uf_crm_campaign_code
    WHERE d.category_id = 11
), reached AS (
    SELECT id, date_create, camp_level2, level, min(created_time) FILTER (WHERE sort >= 20 + 10 * level) AS reached_at
    FROM moves, range(1, 9) AS l(level) GROUP BY ALL
), observed AS (
    SELECT camp_level2, level, reached_at IS NOT NULL AS got,
           greatest(epoch_us(coalesce(reached_at, (SELECT max(created_time) FROM stage_history))) - epoch_us(date_create), 0) // 86400000000 AS days
    FROM reached
), per_day AS (
    SELECT camp_level2, level, days, count(*) FILTER (WHERE got) AS e, count(*) AS n FROM observed GROUP BY ALL
), at_risk AS (
    SELECT *, sum(n) OVER (PARTITION BY camp_level2, level ORDER BY days DESC) AS still FROM per_day
), curve AS (
    SELECT *, product(1 - e / still) OVER (PARTITION BY camp_level2, level ORDER BY days) AS open FROM at_risk
)
SELECT camp_level2, level,
       sum(n)::BIGINT AS deals,
       sum(e)::BIGINT AS reached,
       (1 - coalesce(min(open) FILTER (WHERE days <= 7), 1)) * 100 AS reached_7,
       (1 - coalesce(min(open) FILTER (WHERE days <= 30), 1)) * 100 AS reached_30,
       min(days) FILTER (WHERE open <= 0.5 + 1e-9) AS median_days
FROM curve GROUP BY ALL
