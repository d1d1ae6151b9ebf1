"""Readers and writers. Reads use explicit schemas, and writes never overwrite existing files."""
