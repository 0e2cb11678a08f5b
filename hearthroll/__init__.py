"""Spark jobs that validate, clean, report on and publish a register of residential buildings."""

__version__ = "0.1.0"
