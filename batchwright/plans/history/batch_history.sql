SELECT
    country,
    name AS batch_name,
    count(DISTINCT model_id) FILTER (model_type = 'Entity') AS n_entities,
    count(DISTINCT model_id) FILTER (model_type = 'Case') AS n_cases,
    count(DISTINCT model_id) FILTER (model_type = 'Contact') AS n_contacts,
    min(created_at) AS first_tagged_at,
    max(created_at) AS last_tagged_at
FROM active
JOIN profiles USING (model_type, model_id)
WHERE category = 2 AND name IS NOT NULL
GROUP BY ALL
