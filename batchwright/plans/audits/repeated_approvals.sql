SELECT
    case_id,
    count(*) AS n_rows,
    count(
        DISTINCT (machines_approved_for_engagement, approved_machines_quantity, all_time_machines)
    ) AS n_versions,
    min(approved_machines_quantity) AS min_quantity,
    max(approved_machines_quantity) AS max_quantity,
    sum(approved_machines_quantity)::BIGINT AS sum_quantity,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM approvals
WHERE case_id IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
