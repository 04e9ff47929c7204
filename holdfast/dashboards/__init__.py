"""Datasets for the executive, worklist and engagement dashboards."""
