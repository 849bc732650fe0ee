WITH gaps AS (
    SELECT
        model_type,
        tag_id,
        name,
        created_at,
        epoch_us(created_at) - lag(epoch_us(created_at))
            OVER (PARTITION BY model_type, tag_id ORDER BY created_at) AS pause
    FROM model_tags
    JOIN tags ON id = tag_id
    WHERE model_type IN ('Case', 'Contact') AND tag_category_id = 2 AND created_at IS NOT NULL
),
sessions AS (
    SELECT
        *,
        count(*) FILTER (pause > 1800000000)
            OVER (PARTITION BY model_type, tag_id ORDER BY created_at) AS session_no
    FROM gaps
)
SELECT
    model_type,
    tag_id,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    name AS batch_name,
    count(*) AS n_links
FROM sessions
GROUP BY model_type, tag_id, name, session_no
