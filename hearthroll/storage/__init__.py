"""Storage utilities for staging intermediate results and publishing job outputs."""
