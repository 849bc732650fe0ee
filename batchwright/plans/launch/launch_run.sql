WITH written AS (
    SELECT country, 'Entities, Cases and RO' AS kind FROM opportunities
    UNION ALL
    SELECT country, 'Contacts' FROM exported_contacts
)
SELECT
    country,
    kind,
    batch,
    held,
    'Export - ' || country || ' - Batch ' || batch || ' - ' || kind AS output_name,
    (SELECT count(*) FROM written w WHERE w.country = o.country AND w.kind = o.kind) AS n_rows
FROM (SELECT *, unnest(['Entities, Cases and RO', 'Contacts']) AS kind FROM case_batches) o
WHERE with_holds
