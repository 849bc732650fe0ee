WITH batches AS (
    SELECT DISTINCT model_type, model_id, name FROM active WHERE category = 2 AND name IS NOT NULL
)
SELECT contact_id, own.name AS contact_batch, entity_id, parent.batch AS entity_batch
FROM all_contacts c
JOIN batches own ON own.model_type = 'Contact' AND own.model_id = contact_id
LEFT JOIN entity_profiles parent USING (entity_id)
WHERE live
    AND entity_id IS NOT NULL
    AND NOT EXISTS (
        FROM batches b
        WHERE b.model_type = 'Entity' AND b.model_id = c.entity_id AND b.name = own.name
    )
