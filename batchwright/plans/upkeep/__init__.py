"""Maintenance jobs for derived tables: tag profiles, tag links and company fields."""
