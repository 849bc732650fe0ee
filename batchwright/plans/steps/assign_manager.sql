SELECT country, id, case_id, entity_id, manager_name, manager_email, manager_phone
FROM all_cases
LEFT JOIN countries USING (country)
WHERE live AND country IS NOT NULL
