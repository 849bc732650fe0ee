SELECT
    id,
    case_id,
    entity_id,
    c.country AS case_country,
    e.country AS entity_country,
    (SELECT count(*) FROM contacts WHERE parent_entity_id = c.entity_id AND deleted_at IS NULL)
        AS n_contacts
FROM all_cases c
LEFT JOIN entity_profiles e USING (entity_id)
WHERE live AND approved AND entity_id IS NOT NULL AND c.country IS DISTINCT FROM e.country
