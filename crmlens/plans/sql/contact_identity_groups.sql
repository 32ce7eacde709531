-- Connected components of contacts and leads sharing a phone value (values of
-- more than 100 members excluded), by reachability over the links.
WITH RECURSIVE mp AS (
    SELECT DISTINCT entity_id, element_id, value FROM contact_phones
    WHERE entity_id IN ('CONTACT', 'LEAD') AND type_id = 'PHONE' AND value IS NOT NULL AND value <> ''
),
ok AS (SELECT value FROM mp GROUP BY value HAVING COUNT(*) BETWEEN 2 AND 100),
edges AS (
    SELECT DISTINCT a.entity_id AS ae, a.element_id AS ai, b.entity_id AS be, b.element_id AS bi
    FROM mp a JOIN mp b ON a.value = b.value
    WHERE a.value IN (SELECT value FROM ok)
),
members AS (SELECT DISTINCT entity_id, element_id FROM mp),
reach(se, si, te, ti) AS (
    SELECT entity_id, element_id, entity_id, element_id FROM members
    UNION
    SELECT r.se, r.si, e.be, e.bi FROM reach r JOIN edges e ON e.ae = r.te AND e.ai = r.ti
),
g AS (
    SELECT se, si, min({'i': ti, 'e': te}) AS rep, COUNT(*) AS group_size FROM reach GROUP BY se, si
)
SELECT se AS entity_id, si AS element_id, rep.e AS group_entity, rep.i AS group_element, group_size FROM g
