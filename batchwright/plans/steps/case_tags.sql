SELECT id, b.batch, 'Client Approved,Batch ' || b.batch AS case_tags
FROM all_cases
JOIN case_batches b USING (country)
WHERE live AND NOT with_holds
