SELECT id, case_id, entity_id, deleted_at FROM cases SEMI JOIN approvals USING (case_id)
