"""Readers for register tables, register files and the ZIP archives that contain them."""
