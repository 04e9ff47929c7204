"""Read extracts, ingest them into the lake, and write and export tables."""
