"""Publish the cleaned register to tables, databases and files."""
