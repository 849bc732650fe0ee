"""Data quality audits that explain missing, duplicate or wrongly included records in a launch."""
