SELECT country, id, case_id, entity_id, b.batch
FROM all_cases
JOIN case_batches b USING (country)
WHERE live AND with_holds
