WITH carried AS (
    SELECT country, entity_id, batch_number
    FROM entity_labels
    JOIN live_entities USING (entity_id)
    JOIN entity_profiles USING (entity_id)
)
SELECT
    country,
    batch,
    held,
    count(DISTINCT entity_id) FILTER (batch_number = batch) AS n_entities,
    coalesce(max(batch_number), 0) + 1 AS first_free_batch
FROM case_batches
LEFT JOIN carried USING (country)
WHERE with_holds
GROUP BY country, batch, held
