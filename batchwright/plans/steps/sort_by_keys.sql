SELECT
    * EXCLUDE (batched),
    row_number() OVER (PARTITION BY country ORDER BY entity_id, contact_id) AS row_no
FROM contact_records
WHERE NOT batched
