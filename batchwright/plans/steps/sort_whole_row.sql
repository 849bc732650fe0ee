SELECT *, row_number() OVER (PARTITION BY country ORDER BY record) AS row_no
FROM (SELECT * EXCLUDE (with_holds, id, held) FROM case_records WHERE NOT with_holds) record
