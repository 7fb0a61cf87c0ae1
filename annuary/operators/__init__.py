"""Reusable DataFrame transformations for the loads, marts and reports."""
