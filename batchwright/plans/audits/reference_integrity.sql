WITH foreign_keys(ref_name, parent) AS (
    VALUES
        ('link_tag', 'tags'),
        ('link_entity', 'entities'),
        ('link_case', 'cases'),
        ('link_contact', 'contacts'),
        ('case_entity', 'entities'),
        ('contact_entity', 'entities'),
        ('target_campaign', 'campaigns'),
        ('target_entity', 'entities')
),
children(ref_name, id, deleted_at) AS (
    SELECT 'link_tag', tag_id, deleted_at FROM model_tags
    UNION ALL
    SELECT 'link_' || lower(model_type), model_id, deleted_at FROM model_tags
    WHERE model_type IN ('Entity', 'Case', 'Contact')
    UNION ALL SELECT 'case_entity', entity_id, deleted_at FROM cases
    UNION ALL SELECT 'contact_entity', parent_entity_id, deleted_at FROM contacts
    UNION ALL SELECT 'target_campaign', campaign_id, deleted_at FROM campaign_targets
    UNION ALL SELECT 'target_entity', entity_id, deleted_at FROM campaign_targets
),
parents(parent, id, deleted_at) AS (
    SELECT 'tags', id, deleted_at FROM tags
    UNION ALL SELECT 'entities', id, deleted_at FROM entities
    UNION ALL SELECT 'cases', id, deleted_at FROM cases
    UNION ALL SELECT 'contacts', id, deleted_at FROM contacts
    UNION ALL SELECT 'campaigns', id, deleted_at FROM campaigns
)
SELECT
    k.ref_name,
    count(c.ref_name) AS n_rows,
    count(c.ref_name) - count(c.id) AS n_null,
    count(c.id) - count(p.id) AS n_missing,
    count(p.deleted_at) AS n_deleted,
    count(p.id) - count(p.deleted_at) AS n_ok
FROM foreign_keys k
LEFT JOIN children c ON c.ref_name = k.ref_name AND c.deleted_at IS NULL
LEFT JOIN parents p ON p.parent = k.parent AND p.id = c.id
GROUP BY ALL
