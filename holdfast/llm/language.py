"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained using follow-the-regularised-leader with elastic-net penalties (FTRL-Proximal; McMahan
et al., 2013), which leaves most of them at exactly zero. Probabilities are then calibrated by temperature
scaling on held-out rows (Guo et al., 2017).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from holdfast.llm.arrays import RaggedArray, slices_by_size
from holdfast.llm.corpus import text_bytes
from holdfast.llm.counts import count_keys
from holdfast.llm.samples import ModelParameters, Sample, SampleLimits, fit_on_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 20
HASH_MULTIPLIER = 0x9E3779B1
# Every Nth sampled row of each language is held out for temperature calibration.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, rows: list[tuple[np.ndarray, np.ndarray, int]], shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix on rows of (features, values, label)."""
        z, grad_sq_sum = np.zeros((2, *shape))
        for features, values, label in rows * self.epochs:
            old_sq_sum = grad_sq_sum[features]
            weights = self._leader(z[features], old_sq_sum)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
            z[features] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has one row per entry in ``buckets`` and one column per language.

    Only buckets with a non-zero weight are stored.
    """

    languages: list[str]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float

    def logits(self, buckets: RaggedArray, counts: np.ndarray) -> np.ndarray:
        bucket_to_row = np.full(len(self.idf), -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        rows = RaggedArray(bucket_to_row[buckets.values], buckets.offsets)
        values = RaggedArray(tf_idf(buckets, counts, self.idf), buckets.offsets)
        has_weight = rows.values >= 0
        sums = [
            x @ self.weights[idx]
            for idx, x in zip(rows.where(has_weight), values.where(has_weight))
        ]
        return np.reshape(sums, (len(buckets), len(self.languages))) / self.temperature

    def predict(self, texts: pa.Array) -> pa.Array:
        buckets, counts = ngram_counts(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = buckets.lengths > 0
            probabilities = _softmax(self.logits(buckets, counts))[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def ngram_counts(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Count each text's hashed n-grams after lowercasing and collapsing runs of non-letters to a space.

    Texts without letters produce no n-grams.
    """
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(
        np.arange(codepoints.max() + 1, dtype=np.uint32).view("U1")
    ).take(codepoints)
    normalised = RaggedArray.of_lengths(
        np.where(is_letter, codepoints, ord(" ")), [*map(len, padded)]
    )
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[normalised.offsets[:-1]] = np.logical_or.reduceat(
        is_letter, normalised.offsets[:-1]
    )
    characters = normalised.where(keep_mask)

    text_starts = characters.offsets[:-1][characters.lengths > 0]
    hashes = np.zeros(len(characters.values), np.uint32)
    buckets = np.empty((len(hashes), MAX_NGRAM_LENGTH), np.uint32)
    for order in range(MAX_NGRAM_LENGTH):
        # Extend the n-gram ending at the previous character, resetting the hash at the start of each text.
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = 0
        hashes = (hashes ^ hashes >> 15 ^ characters.values) * HASH_MULTIPLIER
        buckets[:, order] = hashes >> 32 - BUCKET_BITS
    return RaggedArray(buckets.ravel(), characters.offsets * MAX_NGRAM_LENGTH).counted()


def tf_idf(buckets: RaggedArray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with sublinear term frequencies, L2-normalised per text."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets.values]
    return values / buckets.spread(
        np.sqrt(buckets.row_sums(values**2), dtype=np.float32)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Targets are Laplace-smoothed; otherwise, perfect accuracy would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_rows, num_classes = logits.shape
    targets = (num_rows * np.eye(num_classes)[labels] + 1) / (num_rows + num_classes)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(TEMPERATURES, key=log_loss))


def fit_language_model(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(),
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the ``text`` of rows with a non-null ``lang``.

    Document frequencies are computed over all labelled rows. Weights and temperature are fitted on a
    language-balanced sample, drawn by ``doc_id`` and bounded by ``limits``.
    """
    labelled = documents.selectExpr("doc_id", "text", "string(lang) AS label").where(
        "label IS NOT NULL"
    )
    idf = _compute_idf(labelled)
    params = fit_on_sample(
        labelled,
        labelled,
        ngram_counts,
        limits,
        lambda sample: _fit(sample, idf, optimiser),
    )
    languages = params["languages"].tolist()
    temperature = float(params["temperature"])
    return LanguageModel(
        languages, idf, params["buckets"], params["weights"], temperature
    )


def _fit(sample: Sample, idf: np.ndarray, optimiser: Ftrl) -> ModelParameters:
    in_use = np.zeros(len(idf), bool)
    for block in sample.blocks:
        in_use[block.buckets.values] = True
    bucket_to_feature = np.cumsum(in_use, dtype=np.int32) - 1

    train_rows = []
    holdout_rows = []
    label_counts = Counter()
    for block in sample.blocks:
        values = RaggedArray(
            tf_idf(block.buckets, block.counts, idf), block.buckets.offsets
        )
        for buckets, row_values, label in zip(block.buckets, values, block.labels):
            label_counts[label] += 1
            rows = (
                train_rows if label_counts[label] % CALIBRATION_STRIDE else holdout_rows
            )
            rows.append((bucket_to_feature[buckets], row_values, label))
    # The sample ends with only the most common languages, so reverse it to finish training on all of them.
    weights = optimiser.fit(train_rows[::-1], (in_use.sum(), len(sample.classes)))

    logits = np.array(
        [values @ weights[features] for features, values, _ in holdout_rows]
    )
    has_weight = weights.any(axis=1)
    return {
        "languages": np.array(sample.classes, str),
        "buckets": np.flatnonzero(in_use)[has_weight],
        "weights": weights[has_weight],
        "temperature": np.array(
            fit_temperature(logits, np.array([label for _, _, label in holdout_rows]))
        ),
    }


def _compute_idf(documents: DataFrame) -> np.ndarray:
    def extract_buckets(texts: pa.Array) -> RaggedArray:
        buckets, _ = ngram_counts(texts)
        return RaggedArray(buckets.values.astype(np.int64), buckets.offsets)

    counts = count_keys(
        documents.withColumn("learn", lit(True)), extract_buckets
    ).toArrow()
    doc_freqs = np.bincount(
        counts["key"].to_numpy(), counts["occurrences"].to_numpy(), 1 << BUCKET_BITS
    )
    return (1 + np.log((1 + documents.count()) / (1 + doc_freqs))).astype(np.float32)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, based only on the full ``text``.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. Each row is scored independently, including duplicates.
    """
    prediction = _predict_language(model)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_confidence(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose identified language scores at least ``min_score``, using it to fill a null ``lang``."""
    prediction = _predict_language(model, once=True)
    df = documents.select(struct("*").alias("row"), prediction.alias("found"))
    df = df.where(f"found.lang_pred <> '{UNDETERMINED}'").where(
        col("found.score") >= min_score
    )
    row_with_lang = col("row").withField(
        "lang", coalesce("row.lang", "found.lang_pred")
    )
    return df.select(row_with_lang.alias("row")).select("row.*")


def _predict_language(model: LanguageModel, once: bool = False) -> Column:
    """Build the prediction column. ``once`` stops Spark from duplicating the UDF call in filter pushdown."""

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[rows]) for rows in slices_by_size(texts)]
        )

    return (predict.asNondeterministic() if once else predict)(text_bytes())
