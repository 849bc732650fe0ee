"""Ingestion of CRM snapshots, approval sheets and the current approval for each case."""
