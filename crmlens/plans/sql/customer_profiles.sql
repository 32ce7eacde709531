WITH typed AS (
    SELECT value AS typed, entity_id AS kind, element_id, NULL AS price, NULL AS order_date
    FROM contact_phones WHERE type_id = 'PHONE' AND entity_id IN ('CONTACT', 'LEAD')
    UNION ALL SELECT phone, 'ORDER', NULL, price, order_date FROM purchases
    UNION ALL SELECT phone, 'HANDOUT', NULL, NULL, NULL FROM handouts
), digits AS (
    SELECT *, regexp_replace(typed, '[^0-9]', '', 'g') AS d FROM typed
), numbered AS (
    SELECT *, CASE WHEN length(d) = 11 AND d LIKE '84%' THEN '0' || substr(d, 3)
                   WHEN length(d) = 9 AND d NOT LIKE '0%' THEN '0' || d ELSE d END AS phone
    FROM digits
), valid AS (
    SELECT * FROM numbered WHERE length(phone) = 10 AND phone LIKE '0%'
), deal_counts AS (
    SELECT phone, count(*) AS deals
    FROM (SELECT DISTINCT phone, element_id FROM valid WHERE kind = 'CONTACT') c JOIN deals d ON d.contact_id = c.element_id
    GROUP BY phone
)
SELECT phone,
       count(DISTINCT typed) AS spellings,
       count(DISTINCT element_id) FILTER (WHERE kind = 'CONTACT') AS contacts,
       count(DISTINCT element_id) FILTER (WHERE kind = 'LEAD') AS leads,
       coalesce(any_value(deals), 0) AS deals,
       count(*) FILTER (WHERE price > 0) AS orders,
       coalesce(sum(price) FILTER (WHERE price > 0), 0)::DECIMAL(28,2) AS revenue,
       min(order_date) FILTER (WHERE price > 0) AS first_order,
       max(order_date) FILTER (WHERE price > 0) AS last_order,
       count(*) FILTER (WHERE kind = 'HANDOUT') AS handouts
FROM valid LEFT JOIN deal_counts USING (phone)
GROUP BY phone
