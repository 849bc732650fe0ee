SELECT
    country,
    country IN (SELECT country FROM countries) AS planned,
    campaign_name,
    batch_name,
    batch_number AS current_batch,
    CASE
        WHEN batch_name IS NULL THEN 'no_batch'
        WHEN batch_number IS NULL THEN 'bad_label'
        ELSE 'ok'
    END AS status
FROM known_countries
LEFT JOIN latest USING (country)
