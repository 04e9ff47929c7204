"""Analyses beyond the gold tables: revenue trends, app usage, territories and outreach."""
