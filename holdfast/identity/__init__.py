"""Identity resolution beyond e-mail matching: coverage, phone matching, clustering and duplicate detection."""
