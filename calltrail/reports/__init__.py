"""Read-only reports on the audit trail. Each takes DataFrames and returns a single DataFrame."""
