SELECT
    contact_id,
    'Export - ' || country || ' - Batch ' || batch || ' - Contacts'
        || if(earlier < 1048575, '', ' (' || (earlier // 1048575 + 1) || ')')
        || '.xlsx' AS file_name,
    earlier % 1048575 + 2 AS line
FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY entity_id, contact_id) - 1 AS earlier
    FROM contact_records
    WHERE NOT batched
)
