SELECT DISTINCT
    request_id,
    r.country,
    r.batch,
    c.entity_id,
    contact_id,
    concat_ws(',', r.country, region, 'Batch ' || r.batch, 'Send Scheduled Emails') AS contact_tags
FROM (SELECT *, unnest(case_ids) AS case_id FROM export_requests) r
JOIN cases USING (case_id)
JOIN all_contacts c ON c.entity_id = cases.entity_id AND c.country = r.country
WHERE c.live AND NOT c.batched AND r.batch IS NOT NULL
