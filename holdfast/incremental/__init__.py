"""Incremental table updates from batch loads and change feeds, without full rebuilds."""
