WITH steps AS (
    SELECT DISTINCT model_id, created_at, tag_id, name
    FROM model_tags
    JOIN tags ON id = tag_id
    WHERE model_type = 'Case'
        AND tag_category_id = 4
        AND name IS NOT NULL
        AND created_at IS NOT NULL
),
moves AS (
    SELECT
        model_id,
        name AS from_decision,
        lead(name) OVER in_order AS to_decision,
        epoch_us(lead(created_at) OVER in_order) - epoch_us(created_at) AS duration
    FROM steps
    WINDOW in_order AS (PARTITION BY model_id ORDER BY created_at, tag_id)
)
SELECT
    from_decision,
    to_decision,
    count(*) AS n_moves,
    count(DISTINCT model_id) AS n_cases,
    avg(duration) / 3600e6 AS mean_hours
FROM moves
WHERE to_decision IS NOT NULL
GROUP BY ALL
