"""Sample corpus fixture for testing the predefined queries."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(sample_dir) -> dict[int, dict]:
    """Return the sample documents keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
