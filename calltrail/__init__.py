"""Publish, search and analyse the audit trail of an LLM gateway with PySpark."""

__version__ = "0.1.0"
