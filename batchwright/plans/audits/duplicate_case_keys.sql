SELECT
    case_id,
    count(*) AS n_cases,
    count(DISTINCT entity_id) AS n_entities,
    min(id) AS first_id,
    max(id) AS last_id,
    approved
FROM all_cases
WHERE live AND case_id IS NOT NULL
GROUP BY ALL
HAVING n_cases > 1
