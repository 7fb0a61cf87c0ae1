"""Analyses and models of the consolidated panel."""
