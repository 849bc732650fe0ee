SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY machines DESC, entity_id))::INTEGER AS place,
    entity_id,
    machines,
    n_cases
FROM (
    SELECT
        country,
        entity_id,
        coalesce(sum(quantity), 0)::BIGINT AS machines,
        count(DISTINCT id) AS n_cases
    FROM opportunities
    WHERE planned AND entity_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 20
