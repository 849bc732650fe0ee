WITH in_step AS (
    SELECT c.id
    FROM cases c
    JOIN active own ON own.model_type = 'Case' AND own.model_id = c.id AND own.category = 2
    JOIN (SELECT DISTINCT model_id, name FROM active WHERE model_type = 'Entity' AND category = 2) e
        ON e.model_id = c.entity_id AND e.name = own.name
)
SELECT
    id,
    case_id,
    entity_id,
    CASE
        WHEN approved AND NOT imported THEN 'not_imported'
        WHEN imported AND NOT approved THEN 'not_approved'
        WHEN imported AND batch IS NULL THEN 'no_batch'
        WHEN imported AND id NOT IN (FROM in_step) THEN 'entity_not_tagged'
    END AS finding
FROM (SELECT *, id IN (SELECT id FROM import_marks) AS imported FROM all_cases WHERE live)
WHERE finding IS NOT NULL
