"""Audit and ingest raw register files and archives."""
