WITH strings AS (
    SELECT 'Entity' AS model_type, entity_id AS model_id, entity_tags AS tag_string
    FROM case_records WHERE NOT with_holds AND entity_id IS NOT NULL
    UNION SELECT 'Case', id, case_tags FROM case_records WHERE NOT with_holds
    UNION SELECT 'Contact', contact_id, contact_tags FROM contact_records WHERE NOT batched
),
pieces AS (
    SELECT DISTINCT model_type, model_id, unnest(string_split(tag_string, ',')) AS tag_name
    FROM strings
),
resolved AS (
    SELECT *, (SELECT min(id) FROM tags WHERE name = tag_name AND deleted_at IS NULL) AS tag_id
    FROM pieces
    WHERE tag_name <> ''
)
SELECT
    *,
    CASE
        WHEN tag_id IS NULL THEN 'unknown_tag'
        WHEN EXISTS (
            FROM active a
            WHERE a.model_type = r.model_type AND a.model_id = r.model_id AND a.name = r.tag_name
        ) THEN 'present'
        ELSE 'inserted'
    END AS action
FROM resolved r
