WITH live_keys AS (SELECT case_id FROM cases WHERE deleted_at IS NULL AND case_id IS NOT NULL),
typed AS (
    SELECT
        translate(
            regexp_replace(a.case_id, '[\s\v\p{Z}]', '', 'g'), '０１２３４５６７８９＃', '0123456789#'
        ) AS case_id,
        a.case_id AS typed_case_id,
        count(*) AS n_approvals,
        sum(approved_machines_quantity)::BIGINT AS machines
    FROM approvals a
    GROUP BY a.case_id
)
SELECT *, EXISTS (FROM approvals a WHERE a.case_id = typed.case_id) AS already_approved
FROM typed
WHERE regexp_full_match(case_id, '[0-9]+#[0-9]')
    AND case_id IN (FROM live_keys)
    AND typed_case_id NOT IN (FROM live_keys)
