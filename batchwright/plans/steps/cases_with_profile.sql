SELECT id, case_id, entity_id, country, region, batch, unq_reason, investigation_on_hold
FROM all_cases
WHERE live AND coalesce(country, region, batch, unq_reason, investigation_on_hold) IS NOT NULL
