-- Stages of the sales funnel (category 11, entity LIKE 'DEAL_STAGE%').
SELECT id, category_id, name AS stage_name, status_id, sort
FROM crm_stages
WHERE category_id = 11 AND entity_id LIKE 'DEAL_STAGE%'
