"""Batch jobs that publish, search and maintain the audit tables."""
