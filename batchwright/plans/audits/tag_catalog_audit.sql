WITH catalog AS (
    SELECT
        *,
        if(name IS NULL, id, min(id) OVER (PARTITION BY trim(lower(name), ' '))) AS canonical_id
    FROM tags
    WHERE deleted_at IS NULL
)
SELECT
    id AS tag_id,
    name,
    tag_category_id,
    count(DISTINCT model_id) FILTER (model_type = 'Entity') AS n_entities,
    count(DISTINCT model_id) FILTER (model_type = 'Case') AS n_cases,
    count(DISTINCT model_id) FILTER (model_type = 'Contact') AS n_contacts,
    canonical_id,
    coalesce(name, '') LIKE '%,%' AS has_comma,
    starts_with(coalesce(name, ''), 'Batch') <> (coalesce(tag_category_id, 0) = 2) AS batch_mismatch
FROM catalog
LEFT JOIN model_tags l ON l.tag_id = id AND l.deleted_at IS NULL
GROUP BY ALL
