WITH numbered AS (
    SELECT country, manager_name, coalesce(max(batch_number), 0) + 1 AS batch
    FROM countries
    LEFT JOIN candidates USING (country)
    GROUP BY ALL
)
SELECT
    id,
    country,
    n.batch,
    entity_id,
    case_id,
    concat_ws(',', country, region, 'Batch ' || n.batch, 'Send Scheduled Emails') AS entity_tags,
    'Client Approved,Batch ' || n.batch AS case_tags,
    manager_name AS account_manager,
    quantity,
    total_machines,
    years
FROM opportunities o
JOIN numbered n USING (country)
JOIN live_entities USING (entity_id)
WHERE o.batch IS NULL AND unq_reason IS NULL AND investigation_on_hold IS NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY
        received_at DESC,
        quantity DESC NULLS LAST,
        total_machines DESC NULLS LAST,
        years DESC NULLS LAST
) = 1
