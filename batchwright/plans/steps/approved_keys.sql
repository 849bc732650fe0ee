SELECT DISTINCT case_id FROM approvals WHERE case_id IS NOT NULL
