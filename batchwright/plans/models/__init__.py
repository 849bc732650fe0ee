"""Scoring and clustering models for planning outreach and imputing missing CRM data."""
