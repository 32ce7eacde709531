-- Funnel stage names classified as Deal (trimmed name starts with L5-L8) or Lead.
SELECT id, name AS stage_name,
    CASE WHEN regexp_matches(
        regexp_replace(name, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+', ''), '^L[5-8]')
    THEN 'Deal' ELSE 'Lead' END AS stage_class
FROM crm_stages
WHERE category_id = 11 AND entity_id LIKE 'DEAL_STAGE%'
