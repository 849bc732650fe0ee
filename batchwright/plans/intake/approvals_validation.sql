SELECT
    *,
    CASE
        WHEN coalesce(case_id, '') = '' THEN 'missing_key'
        WHEN NOT regexp_full_match(case_id, '[0-9]+#[0-9]') THEN 'malformed_key'
        WHEN NOT EXISTS (FROM cases c WHERE c.case_id = a.case_id) THEN 'unknown_case'
        WHEN NOT EXISTS (FROM cases c WHERE c.case_id = a.case_id AND c.deleted_at IS NULL)
            THEN 'deleted_case'
        WHEN approved_machines_quantity IS NULL THEN 'missing_quantity'
        WHEN approved_machines_quantity < 1 THEN 'bad_quantity'
        WHEN approved_machines_quantity > all_time_machines THEN 'exceeds_total'
        ELSE 'ok'
    END AS status
FROM approvals a
