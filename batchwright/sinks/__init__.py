"""Sinks for import records: sorted CSV outputs, named workbooks and their manifest."""
