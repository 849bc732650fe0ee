SELECT case_id, id, entity_id, approvals.* EXCLUDE (case_id)
FROM cases
JOIN approvals USING (case_id)
WHERE deleted_at IS NULL
