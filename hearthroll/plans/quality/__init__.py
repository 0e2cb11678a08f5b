"""Data quality gates that validate an export before publishing, and profiles that diagnose its defects."""
