SELECT *, if(held, current_batch, current_batch + 1) AS batch
FROM (
    SELECT
        entity_id,
        country,
        batch_number AS current_batch,
        country IN (SELECT country FROM countries JOIN holds USING (country_no)) AS held
    FROM entity_labels
    JOIN entity_profiles USING (entity_id)
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY batch_name DESC) = 1
)
