-- Packages counting for purchase profiles: active category, name without 'uni'.
SELECT id, name,
    COALESCE(category_status = 1 AND name IS NOT NULL AND name NOT LIKE '%uni%', false) AS eligible
FROM packages
