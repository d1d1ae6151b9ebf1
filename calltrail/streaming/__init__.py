"""Structured Streaming jobs over the change feed. All of them can be stopped and resumed."""
