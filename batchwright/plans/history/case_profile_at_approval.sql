WITH judged AS (
    SELECT
        o.*,
        t.name,
        t.tag_category_id,
        coalesce(l.created_at <= received_at, true)
            AND coalesce(l.deleted_at > received_at, true)
            AND coalesce(t.deleted_at > received_at, true) AS in_force
    FROM opportunities o
    LEFT JOIN model_tags l ON l.model_type = 'Case' AND l.model_id = o.id
    LEFT JOIN tags t ON t.id = l.tag_id
)
SELECT
    id,
    received_at,
    case_id,
    max(name) FILTER (in_force AND tag_category_id = 1) AS country_then,
    count(*) FILTER (in_force AND name = 'Investigation On-Hold') > 0 AS on_hold_then,
    country AS country_now,
    investigation_on_hold IS NOT NULL AS on_hold_now
FROM judged
GROUP BY ALL
