SELECT
    entity_id,
    country,
    case_id,
    manager_name AS account_manager,
    years,
    quantity AS actionable_machines,
    total_machines,
    count(*) OVER (PARTITION BY entity_id) AS n_rows
FROM opportunities
JOIN countries USING (country)
WHERE entity_id IS NOT NULL
QUALIFY n_rows = row_number() OVER (
    PARTITION BY entity_id
    ORDER BY country_no, case_id, years NULLS LAST, quantity NULLS LAST, total_machines NULLS LAST
)
