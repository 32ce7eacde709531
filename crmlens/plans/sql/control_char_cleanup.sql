-- Lead text without the characters spreadsheets reject.
SELECT id,
    regexp_replace(full_name, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS full_name,
    regexp_replace(uf_crm_l_sub_status, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS uf_crm_l_sub_status,
    regexp_replace(uf_crm_l_ly_do_that_bai, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS uf_crm_l_ly_do_that_bai,
    regexp_replace(uf_crm_distributor, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS uf_crm_distributor,
    regexp_replace(uf_crm_student_class, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS uf_crm_student_class
FROM leads
