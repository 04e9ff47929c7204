"""The staging, silver and gold models, from raw tables to the retention worklist."""
