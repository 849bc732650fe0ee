"""Input sources: Parquet tables, the CRM database and the client's approval sheets."""
