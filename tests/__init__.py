"""Tests for the batchwright library."""
