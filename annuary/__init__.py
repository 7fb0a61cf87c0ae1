"""Annuary: yearly country indicators from public providers, consolidated with Spark."""

__version__ = "0.2.0"
