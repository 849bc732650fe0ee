WITH companies AS (
    SELECT entity_id, count(DISTINCT id) AS n_cases, count(DISTINCT contact_id) AS n_contacts
    FROM exported_cases
    LEFT JOIN (SELECT entity_id, contact_id FROM all_contacts WHERE live) USING (entity_id)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    entity_id,
    CASE
        WHEN n_contacts = 0 THEN 'no_contacts'
        WHEN country IS NULL THEN 'no_country'
        WHEN country NOT IN (SELECT country FROM countries) THEN 'other_country'
        ELSE 'all_batched'
    END AS reason,
    n_cases,
    n_contacts
FROM companies
LEFT JOIN entity_profiles USING (entity_id)
WHERE entity_id NOT IN (SELECT entity_id FROM exported_contacts)
