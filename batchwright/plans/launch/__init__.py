"""Launch preparation: batch numbers, case exports and contact exports."""
