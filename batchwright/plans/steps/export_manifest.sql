WITH outputs AS (
    SELECT country, current_batch + 1 AS batch, 'Entities, Cases and RO' AS kind, count(id) AS size
    FROM country_plan LEFT JOIN opportunities USING (country) GROUP BY country, current_batch
    UNION ALL
    SELECT country, current_batch, 'Contacts', count(contact_id)
    FROM country_plan LEFT JOIN exported_contacts USING (country) GROUP BY country, current_batch
)
SELECT
    country,
    batch,
    'Export - ' || country || ' - Batch ' || batch || ' - ' || kind
        || if(rows_before = 0, '', ' (' || (rows_before // 1048575 + 1) || ')')
        || '.xlsx' AS file_name,
    least(size - rows_before, 1048575) AS n_rows,
    rows_before
FROM (SELECT *, unnest(range(0, greatest(size, 1), 1048575)) AS rows_before FROM outputs)
