"""Transforms shared by jobs, reports and streams: changes to log rows, and log rows to calls."""
