WITH surviving AS (
    SELECT country, batch, 2 AS run, entity_id, case_id FROM case_records WHERE with_holds
    UNION ALL
    SELECT country, current_batch + 1, 1, entity_id, case_id
    FROM opportunities
    JOIN country_plan USING (country)
    WHERE held AND received_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
)
SELECT
    country,
    batch,
    row_number() OVER (PARTITION BY country, batch ORDER BY entity_id, case_id) AS row_no,
    run,
    entity_id,
    case_id
FROM surviving
