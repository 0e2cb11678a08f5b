"""Geospatial analysis of house coordinates."""
