"""Intermediate export steps as standalone jobs, for debugging why a row is included or excluded."""
