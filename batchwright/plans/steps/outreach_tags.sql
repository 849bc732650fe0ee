SELECT
    id,
    country,
    region,
    b.batch,
    concat_ws(',', country, region, 'Batch ' || b.batch, 'Send Scheduled Emails') AS entity_tags
FROM all_cases
JOIN case_batches b USING (country)
WHERE live AND NOT with_holds
