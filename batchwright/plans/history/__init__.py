"""Reports on how tags, decisions, approvals and batches changed over time."""
