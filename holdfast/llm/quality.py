"""An ordinal quality classifier: cumulative-link regression (McCullagh, 1980) on hashed text features.

All grades share one weight per feature, so each text gets a single score. Ordered thresholds separate the
grades: the probability of a given grade or higher is ``sigmoid(score - threshold)``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from holdfast.llm.arrays import (
    ASCII_LOWER,
    RaggedArray,
    hash_spans,
    find_runs,
    splitmix64,
    slices_by_size,
)
from holdfast.llm.corpus import text_bytes
from holdfast.llm.samples import ModelParameters, Sample, SampleLimits, fit_on_sample

BUCKETS = 1 << 20
# Prefix lengths, in bytes, used to approximate word stems.
STEM_LENGTHS = (4, 6)
# Added to every text's total feature count, so that words in very short texts are not overweighted.
LENGTH_PRIOR = 100
# Smoothing pseudocount for the prior that a feature is equally common in all grades.
EVIDENCE_PRIOR = 5
# Number of past steps used for the L-BFGS search direction, and the relative improvement at which to stop.
LBFGS_HISTORY_SIZE = 8
CONVERGENCE_TOLERANCE = 1e-5

SPACE, LETTER, DIGIT, SYMBOL = range(4)


def _classify_byte(byte: bytes) -> int:
    if byte.isalpha() or not byte.isascii():
        return LETTER
    return SPACE if byte.isspace() else DIGIT if byte.isdigit() else SYMBOL


BYTE_CLASSES = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.uint8
)


def token_counts(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Count the hashed token features of each text: lowercase form, stems and shape.

    A token is a run of letters, digits or symbols. Its shape encodes its byte class, whether it starts and
    ends with an uppercase letter, and whether it repeats the previous token.
    """
    data = RaggedArray.of_bytes(texts)
    byte_classes = BYTE_CLASSES.take(data.values)
    lower = ASCII_LOWER.take(data.values)
    tokens, lengths = find_runs(RaggedArray(byte_classes, data.offsets))
    starts = tokens.values
    is_upper = lower != data.values
    token_hashes = hash_spans(lower, starts, lengths)
    stem_hashes = [
        hash_spans(lower, starts, np.minimum(lengths, length))
        for length in STEM_LENGTHS
    ]
    is_repeat = token_hashes == np.roll(token_hashes, 1)
    is_repeat[tokens.offsets[:-1][tokens.lengths > 0]] = False
    shapes = (
        byte_classes[starts] * 8
        + is_upper[starts] * 4
        + is_upper[starts + lengths - 1] * 2
        + is_repeat
    )
    hashes = np.column_stack(
        [token_hashes, *stem_hashes, splitmix64(shapes.astype(np.uint64))]
    )
    return RaggedArray(
        (hashes.ravel() % BUCKETS).astype(np.int32), hashes.shape[1] * tokens.offsets
    ).counted()


def _feature_values(buckets: RaggedArray, counts: np.ndarray) -> np.ndarray:
    """Return square roots of relative frequencies, to normalise for text length and upweight rare tokens."""
    return np.sqrt(
        counts / buckets.spread(buckets.row_sums(counts) + LENGTH_PRIOR),
        dtype=np.float32,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class QualityModel:
    """Ascending ``grades``, the ascending ``thresholds`` between them, and a weight for each bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def reach(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text and grade, the probability of that grade or higher."""
        buckets, counts = token_counts(texts)
        scores = buckets.row_sums(
            self.weights[buckets.values] * _feature_values(buckets, counts)
        )
        tail_probs = (
            _sigmoid(scores[:, None] - self.thresholds) * (buckets.lengths > 0)[:, None]
        )
        return np.column_stack([np.ones(len(scores)), tail_probs])


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(),
    l2: float = 1e-3,
    max_steps: int = 60,
) -> QualityModel:
    """Fit a model on the documents in ``ratings`` (``doc_id`` and an integer ``grade``, higher is better).

    Trains on a class-balanced sample within ``limits``, reweighted to the true grade distribution. Null
    grades and unknown ids are ignored, and a document with multiple ratings uses the lowest.
    """
    labels = ratings.selectExpr("doc_id", "int(grade) AS label")
    fit = partial(fit_cumulative_link, l2=l2, max_steps=max_steps)
    return QualityModel(**fit_on_sample(documents, labels, token_counts, limits, fit))


def fit_cumulative_link(sample: Sample, l2: float, max_steps: int) -> ModelParameters:
    """Maximise the L2-penalised likelihood.

    Thresholds are parameterised as a first value plus positive gaps, so they stay ordered.
    """
    class_ids, labels, sample_counts = np.unique(
        sample.labels, return_inverse=True, return_counts=True
    )
    grades = np.array(sample.classes, np.int64)[class_ids]
    num_thresholds = max(len(class_ids) - 1, 0)
    bucket_weights = np.zeros(BUCKETS, np.float32)
    if not num_thresholds:
        return {"grades": grades, "thresholds": np.zeros(0), "weights": bucket_weights}
    sample_weights = (sample.class_sizes[class_ids] / sample_counts)[labels]
    sample_weights /= sample_weights.mean()

    doc_freq = np.zeros(BUCKETS, np.int32)
    grade_freq = np.zeros((len(class_ids), BUCKETS), np.float32)
    for block in sample.blocks:
        grade_indices = block.buckets.spread(np.searchsorted(class_ids, block.labels))
        np.add.at(doc_freq, block.buckets.values, 1)
        np.add.at(
            grade_freq,
            (grade_indices, block.buckets.values),
            np.sqrt(block.counts, dtype=np.float32),
        )
    # Drop features that occur in only one document to avoid overfitting.
    feature_mask = doc_freq > 1
    scales = _compute_feature_scales(
        grade_freq[:, feature_mask], grade_freq.sum(axis=1, keepdims=True)
    )
    matrix = _SparseBlockMatrix.of(sample, feature_mask, scales)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.logaddexp(0, params[1:num_thresholds])])

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        bounds = np.array([-np.inf, *compute_thresholds(params), np.inf])
        scores = matrix.times(weights)
        margin_lo = scores - bounds[labels]
        margin_hi = bounds[labels + 1] - scores
        # The probability of a grade is sigmoid(margin_lo) * sigmoid(margin_hi) * (1 - exp(-gap)).
        gap_term = -np.expm1(-(margin_lo + margin_hi))
        nll = (
            np.logaddexp(0, -margin_lo) + np.logaddexp(0, -margin_hi) - np.log(gap_term)
        )
        grad_lo, grad_hi = (
            sample_weights * (_sigmoid(-m) + 1 / gap_term - 1)
            for m in (margin_lo, margin_hi)
        )
        threshold_grad = (
            np.bincount(labels, grad_lo)[1:] - np.bincount(labels, grad_hi)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *_sigmoid(params[1:num_thresholds]),
        ]
        weight_grad = matrix.transposed_times(grad_hi - grad_lo) + l2 * weights
        return sample_weights @ nll + l2 / 2 * weights @ weights, np.concatenate(
            [gap_grad, weight_grad]
        )

    params = minimise_lbfgs(
        compute_loss, np.zeros(num_thresholds + matrix.width), max_steps
    )
    bucket_weights[feature_mask] = params[num_thresholds:] * scales
    return {
        "grades": grades,
        "thresholds": compute_thresholds(params),
        "weights": bucket_weights,
    }


def _compute_feature_scales(grade_freq: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each feature's largest squared log ratio of observed to expected frequency across grades.

    Expected frequencies use the top grade's rate. Features are scaled by the result during fitting (after
    Wang and Manning, 2012), so that the L2 penalty lets a few discriminative words outweigh the many common
    ones. Expected frequencies are scaled to each grade's size, so that noise in a grade with few documents
    does not look discriminative. The result is normalised to a mean square of 1 to avoid over-regularising
    small samples, where all ratios are near 1.
    """
    expected = grade_freq[-1] * (totals + 1) / (totals[-1] + 1)
    scales = (
        np.log((grade_freq + EVIDENCE_PRIOR) / (expected + EVIDENCE_PRIOR)) ** 2
    ).max(axis=0)
    return scales * len(scales) ** 0.5 / (np.linalg.norm(scales) or 1)


@dataclass(frozen=True)
class _SparseBlockMatrix:
    """A sparse matrix with ``width`` columns, stored as row blocks of column indices and values."""

    blocks: list[tuple[RaggedArray, np.ndarray]]
    width: int

    @classmethod
    def of(
        cls, sample: Sample, feature_mask: np.ndarray, scales: np.ndarray
    ) -> _SparseBlockMatrix:
        """Build the matrix of scaled feature values for the buckets selected by ``feature_mask``."""
        bucket_to_column = np.cumsum(feature_mask, dtype=np.int32) - 1
        blocks = []
        for block in sample.blocks:
            keep_mask = feature_mask[block.buckets.values]
            columns = RaggedArray(
                bucket_to_column[block.buckets.values], block.buckets.offsets
            ).where(keep_mask)
            values = _feature_values(block.buckets, block.counts)[keep_mask]
            blocks.append((columns, values * scales[columns.values]))
        return cls(blocks, len(scales))

    def times(self, vector: np.ndarray) -> np.ndarray:
        sums = [
            columns.row_sums(vector[columns.values] * values)
            for columns, values in self.blocks
        ]
        return np.concatenate(sums)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        parts = RaggedArray.of_lengths(
            vector, [len(columns) for columns, _ in self.blocks]
        )
        return sum(
            np.bincount(columns.values, columns.spread(part) * values, self.width)
            for (columns, values), part in zip(self.blocks, parts)
        )


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``loss_fn`` must return the loss and its gradient."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - grad_diff @ direction / curvature) * step
        while (
            not (trial := loss_fn(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + direction, trial
        if improvement <= CONVERGENCE_TOLERANCE * loss:
            break
        if (curvature := direction @ grad_diff) > 0:
            history.append((direction, grad_diff, curvature))
            scale = curvature / (grad_diff @ grad_diff)
    return params


def grade_documents(
    documents: DataFrame, model: QualityModel, min_grade: int
) -> DataFrame:
    """Add or replace ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Both depend only on the full ``text``, and every row is scored independently, including duplicates. A
    null or blank text gets the lowest grade. A model trained on a single grade always predicts it, and one
    trained on no ratings returns null.
    """
    prediction = _predict_grade(model, min_grade)
    return documents.withColumns(
        {name: prediction[name] for name in ("expected_grade", "tail_probability")}
    )


def is_selected(tail_probability: Column, min_probability: float = 0.5) -> Column:
    """Return true if ``tail_probability`` is at least ``min_probability`` or is null (no prediction)."""
    return coalesce(tail_probability >= min_probability, lit(True))


def filter_by_grade(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Keep rows whose probability of ``min_grade`` or higher is at least ``min_probability``."""
    tail_probability = _predict_grade(model, min_grade)["tail_probability"]
    return documents.where(is_selected(tail_probability, min_probability))


def _predict_grade(model: QualityModel, min_grade: int) -> Column:
    schema = "struct<expected_grade: double, tail_probability: double>"
    if not len(model.grades):
        return lit(None).cast(schema)
    grade_increments = np.diff(model.grades, prepend=0)
    meets_min_grade = model.grades >= min_grade

    @arrow_udf(schema)
    def grade(texts: pa.Array) -> pa.Array:
        tail_probs = np.concatenate(
            [model.reach(texts[rows]) for rows in slices_by_size(texts)]
        )
        columns = [
            tail_probs @ grade_increments,
            tail_probs[:, meets_min_grade].max(axis=1, initial=0),
        ]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability"]
        )

    return grade(text_bytes())
