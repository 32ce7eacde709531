-- Campaign name for every row of the phone sheet from its stage and purchase profile.
WITH dim AS (SELECT * FROM crm_stages WHERE category_id = 11 AND entity_id LIKE 'DEAL_STAGE%'),
moves AS (
    SELECT d.id, dim.sort, h.created_time
    FROM deals d
    JOIN stage_history h ON h.owner_id = d.id
    JOIN dim ON h.stage_id = dim.status_id AND d.category_id = dim.category_id
    WHERE dim.sort BETWEEN 20 AND 100
),
furthest AS (SELECT id, MAX(sort) AS ms FROM moves GROUP BY id),
phones AS (
    SELECT DISTINCT element_id, value AS phone FROM contact_phones
    WHERE entity_id = 'CONTACT' AND type_id = 'PHONE' AND value IS NOT NULL AND value <> ''
),
pairs AS (
    SELECT ph.phone, f.id, CAST(d.date_create AS DATE) AS day, f.ms
    FROM furthest f JOIN deals d ON d.id = f.id JOIN phones ph ON ph.element_id = d.contact_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY day DESC, id DESC) AS rn FROM pairs),
names AS (SELECT sort, MIN(name) AS stage_name FROM dim GROUP BY sort),
latest_deal_stage AS (
    SELECT r.phone, n.stage_name FROM ranked r LEFT JOIN names n ON n.sort = r.ms WHERE rn = 1
),
eligible AS (
    SELECT o.*, pk.name AS pack, pk.product, pk.product_group, pk.product_name_sms
    FROM purchases o JOIN packages pk ON o.package_id = pk.id
    WHERE o.price > 0 AND pk.category_status = 1 AND pk.name NOT LIKE '%uni%'
),
purchase_ranks AS (
    SELECT id, phone, product_group, order_date,
        CAST(dense_rank() OVER (PARTITION BY phone ORDER BY product_group ASC NULLS LAST) AS BIGINT) AS lan_mua,
        CAST(row_number() OVER (PARTITION BY phone ORDER BY order_date DESC NULLS FIRST, id DESC) AS BIGINT) AS rnk
    FROM eligible WHERE phone IS NOT NULL AND phone <> ''
),
latest_purchase AS (SELECT phone, lan_mua, product_group FROM purchase_ranks WHERE rnk = 1),
keys AS (SELECT DISTINCT phone FROM phone_list WHERE phone IS NOT NULL AND phone <> ''),
sheet AS (SELECT NULLIF(CAST(phone AS VARCHAR), '') AS phone, NULLIF(CAST(cap AS VARCHAR), '') AS cap FROM phone_list),
j AS (
    SELECT s.phone, s.cap, ls.stage_name, lp.lan_mua, lp.product_group
    FROM sheet s
    LEFT JOIN (SELECT * FROM latest_deal_stage WHERE phone IN (SELECT phone FROM keys)) ls ON ls.phone = s.phone
    LEFT JOIN (SELECT * FROM latest_purchase WHERE phone IN (SELECT phone FROM keys)) lp ON lp.phone = s.phone
),
c AS (
    SELECT *,
        CASE WHEN regexp_matches(regexp_replace(stage_name, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '^L[5-8]') THEN 'Deal' ELSE 'Lead' END AS s_class,
        CASE WHEN lan_mua >= 2 THEN 'isbuy_2sp' WHEN lan_mua = 1 THEN 'isbuy' ELSE 'nobuy' END AS buyer
    FROM j
),
k AS (
    SELECT *, CASE WHEN buyer = 'isbuy' THEN
        CASE WHEN contains(lower(regexp_replace(product_group, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), 'edu') THEN 'Edu'
             WHEN contains(lower(regexp_replace(product_group, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), 'babi') THEN 'Babi'
             WHEN contains(lower(regexp_replace(product_group, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), 'tutor') THEN 'Tutor' END END AS pkey
    FROM c
),
assignment AS (
    SELECT
        regexp_replace(phone, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS phone,
        regexp_replace(cap, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS cap,
        regexp_replace(stage_name, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS stage_name,
        lan_mua,
        regexp_replace(product_group, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS product_group,
        regexp_replace(CASE
            WHEN buyer = 'isbuy_2sp' THEN 'Org_KidClass_Tu-van_Demo_isbuy_' || s_class || '_2sp_c' || cap
            WHEN buyer = 'isbuy' AND pkey IS NOT NULL
                THEN 'Org_KidClass_Tu-van-Demo_isbuy_' || pkey || '_' || lower(s_class) || '_c' || cap
            ELSE 'Org_KidClass_Tu-van_Demo_nobuy_' || s_class || '_c' || cap END, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS campaign_mapped,
        s_class, buyer
    FROM k
)
SELECT phone, cap, stage_name, lan_mua, product_group, campaign_mapped FROM assignment
