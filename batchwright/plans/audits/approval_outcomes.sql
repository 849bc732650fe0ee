SELECT
    case_id,
    CASE
        WHEN count(id) = 0 THEN 'unknown_case'
        WHEN NOT bool_or(live) THEN 'case_deleted'
        WHEN bool_or(live AND planned) THEN 'exported'
        WHEN bool_or(live AND country IS NOT NULL) THEN 'other_country'
        ELSE 'no_country'
    END AS outcome,
    n_approvals,
    count(id) AS n_cases,
    n_approvals * count(id) FILTER (live AND planned) AS n_export_rows
FROM (SELECT case_id, count(*) AS n_approvals FROM approvals WHERE case_id IS NOT NULL GROUP BY ALL)
LEFT JOIN all_cases USING (case_id)
GROUP BY case_id, n_approvals
