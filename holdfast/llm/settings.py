"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from holdfast.llm.mixing import MixtureConfig

VECTOR_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20

SHARDS = 24
# Bytes that a shard stores per document in addition to the text: the document id.
RECORD_OVERHEAD = 8

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

# Upweight curated sources and lower-resource languages; all other sources count as web text.
MIXTURE = MixtureConfig(
    domains={
        "books": ("src1", "src2", "src3", "src4"),
        "encyclopedias": ("src5", "src6"),
        "news": ("src7", "src8", "src9", "src10"),
    },
    weights={
        "domain": {"web": 50, "books": 20, "encyclopedias": 15, "news": 15},
        "lang": {"en": 45, "de": 20, "fr": 20, "es": 15},
    },
    max_epochs=3,
)

# Document grades from least to most usable: low quality, well-formed but toxic, and fully usable.
JUNK, TOXIC, CLEAN = range(3)


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Derive each document's ``grade`` from its ``quality`` and ``toxic`` flags; null if undetermined."""
    toxicity_grade = f"CASE int(toxic) WHEN 1 THEN {TOXIC} WHEN 0 THEN {CLEAN} END"
    return labels.selectExpr(
        "doc_id",
        f"CASE int(quality) WHEN 0 THEN {JUNK} WHEN 1 THEN {toxicity_grade} END AS grade",
    )


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
