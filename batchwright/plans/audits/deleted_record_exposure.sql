WITH exported AS (
    SELECT 'Case' AS model_type, id AS model_id, entity_id FROM exported_cases
    UNION ALL
    SELECT 'Contact', contact_id, entity_id FROM exported_contacts
),
judged AS (
    SELECT
        x.*,
        CASE
            WHEN x.entity_id IS NULL THEN 'no_entity'
            WHEN e.id IS NULL THEN 'entity_missing'
            WHEN e.deleted_at IS NOT NULL THEN 'entity_deleted'
            WHEN NOT EXISTS (FROM opportunities o WHERE o.entity_id = x.entity_id)
                THEN 'cases_deleted'
        END AS reason
    FROM exported x
    LEFT JOIN entities e ON e.id = x.entity_id
)
SELECT * FROM judged WHERE reason IS NOT NULL
