"""Intermediate results and persistent tables on storage shared across the cluster."""
