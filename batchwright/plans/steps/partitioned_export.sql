SELECT
    country,
    batch,
    row_number() OVER (PARTITION BY country ORDER BY record) AS row_no,
    * EXCLUDE (country, batch)
FROM (SELECT * EXCLUDE (with_holds, id, held) FROM case_records WHERE NOT with_holds) record
