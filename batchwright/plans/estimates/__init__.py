"""Approximate reports based on sketches and samples, with far less shuffle than exact queries."""
