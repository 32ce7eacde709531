-- Stage moves of deals matched to funnel stages on (stage, deal category).
WITH dim AS (SELECT * FROM crm_stages WHERE category_id = 11 AND entity_id LIKE 'DEAL_STAGE%')
SELECT h.id, h.owner_id, h.created_time, h.stage_id, dim.sort, dim.name AS stage_name
FROM stage_history h
JOIN deals d ON h.owner_id = d.id
JOIN dim ON h.stage_id = dim.status_id AND d.category_id = dim.category_id
