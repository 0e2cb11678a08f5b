"""Validate, load and report on releases: the sets of archives that the publisher issues together."""
