SELECT
    model_type,
    model_id,
    count(*) AS n_countries,
    string_agg(name, '|' ORDER BY name) AS country_names,
    max(name) AS country,
    bool_or(planned) AND NOT arg_max(planned, name) AS hides_planned
FROM (
    SELECT DISTINCT model_type, model_id, name, name IN (SELECT country FROM countries) AS planned
    FROM active
    WHERE category = 1 AND name IS NOT NULL AND model_type IN ('Entity', 'Case', 'Contact')
)
GROUP BY ALL
HAVING n_countries > 1
