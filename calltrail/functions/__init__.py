"""Column expressions for parsing call payloads and timestamps and computing costs."""
