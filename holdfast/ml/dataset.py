"""Labelled customer data, split and preprocessed for the classifiers."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from holdfast.functions.expressions import with_columns, literals
from holdfast.ml import features
from holdfast.ml.labels import with_recorded_label, with_split
from holdfast.session import Result, materialize, run_concurrently
from holdfast.warehouse.models import Warehouse

# Target partition size. Learners keep a partition in memory and iterate over it hundreds of times.
PARTITION_ROWS = 100_000
# Smaller partitions are not worth the overhead of a separate task.
MIN_PARTITION_ROWS = 5_000
# Sentinel held-out fold for training on all rows.
NO_FOLD = -1

NO_LABELS_MESSAGE = "There are no labelled customers to learn from."


@dataclass(frozen=True)
class TrainingRows:
    """Training data: ``unified_customer_id``, ``churn_label``, ``fold`` and ``features`` of length ``width``.

    A tree node with up to ``task_rows`` rows is grown in a single task, a larger one by passes over all
    partitions. Neither this limit nor the partitioning affects the fitted tree. The limit is based on
    memory: a million rows of 35 features take 52 MB binned and 297 MB unbinned.
    """

    rows: DataFrame
    #: Row counts by fold and label.
    counts: Mapping[tuple[int | None, int], int]
    width: int
    task_rows: int = 1_000_000
    _shared: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if not self.counts:
            raise ValueError(NO_LABELS_MESSAGE)

    @classmethod
    def of(cls, preprocessed: DataFrame) -> TrainingRows:
        df = preprocessed.select(
            "unified_customer_id", "churn_label", "fold", "features"
        )
        groups = df.groupBy("fold", "churn_label", F.size("features")).count().collect()
        counts = {(fold, label): count for fold, label, _, count in groups}
        return cls(
            df,
            counts,
            max((num_features for _, _, num_features, _ in groups), default=0),
        )

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    @property
    def churned(self) -> int:
        return sum(count for (_, label), count in self.counts.items() if label == 1)

    @property
    def folds(self) -> list[int]:
        return sorted({fold for fold, _ in self.counts if fold is not None})

    @property
    def class_weights(self) -> tuple[float, float]:
        """Balanced class weights for retained and churned customers, in that order."""
        return self.size / 2 / max(self.size - self.churned, 1), self.size / 2 / max(
            self.churned, 1
        )

    def shared(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Memoize ``compute()`` under ``key``, so that it runs only once across concurrent learners."""
        lock, cached = self._shared.setdefault(key, (Lock(), []))
        with lock:
            if not cached:
                cached.append(compute())
        return cached[0]

    def fold(self, fold: int) -> DataFrame:
        return self.rows.where(f"fold = {fold}")

    def without(self, fold: int) -> TrainingRows:
        """Return the training rows with ``fold`` excluded."""
        counts = {
            group: count for group, count in self.counts.items() if group[0] != fold
        }
        return replace(
            self, rows=self.rows.where(f"NOT fold <=> {fold}"), counts=counts
        )

    def balanced(self) -> DataFrame:
        """Return the rows in MLlib format, with a ``weight`` column that balances the classes."""
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        return self.rows.select(
            array_to_vector("features").alias("features"),
            expr("double(churn_label)").alias("label", metadata=label_metadata),
            expr(f"array({literals(self.class_weights)})[churn_label]").alias("weight"),
        )


@dataclass
class Dataset:
    """Labelled customers with their ``split``, ``fold`` and preprocessed ``features``."""

    rows: DataFrame
    preparation: features.Preprocessor

    @classmethod
    def prepare(
        cls, inputs: DataFrame, hold_out: bool = True, tasks: int = 1
    ) -> Dataset:
        """Fit the preprocessor on :func:`build_model_inputs` output and apply it to the labelled customers.

        Outlier fences are fitted on all customers and scaling on the training split. If ``hold_out``
        is false, every labelled customer is used for training. Given enough rows, the result has
        at least ``tasks`` partitions.
        """
        labelled = inputs.where("churn_label IS NOT NULL")

        def split_and_rank() -> tuple[DataFrame, features.RankedInputs]:
            split_df = (
                with_split(labelled)
                if hold_out
                else with_columns(labelled, split="'train'", fold="int(NULL)")
            )
            return split_df, features.RankedInputs.of(split_df.where("split = 'train'"))

        (split_df, ranked), fences, row_count = run_concurrently(
            inputs.sparkSession,
            split_and_rank,
            lambda: features.fit_fences(inputs),
            labelled.count,
        )
        preprocessor = features.Preprocessor(fences, ranked.scaling(fences))
        if not preprocessor.scaling:
            raise ValueError(NO_LABELS_MESSAGE)
        preprocessed = split_df.selectExpr(
            "unified_customer_id",
            "churn_label",
            "split",
            "fold",
            f"{preprocessor.vector()} AS features",
        )
        num_partitions = max(
            math.ceil(row_count / PARTITION_ROWS),
            min(tasks, row_count // MIN_PARTITION_ROWS),
        )
        return cls(
            materialize(
                preprocessed.repartition(num_partitions, "unified_customer_id")
            ),
            preprocessor,
        )

    @cached_property
    def training(self) -> TrainingRows:
        return TrainingRows.of(self.rows.where("split = 'train'"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")


def build_model_inputs(
    warehouse: Warehouse, features_df: DataFrame | None = None
) -> DataFrame:
    """Materialize each customer's ids, recorded label and raw model inputs.

    The inputs come from ``features_df``, which defaults to the warehouse's feature table.
    """
    feature_table = warehouse.customer_features if features_df is None else features_df
    df = features.with_engineered_features(
        with_recorded_label(feature_table, warehouse)
    )
    id_columns = "unified_customer_id", "erp_customer_id", "email"
    return materialize(
        df.selectExpr(*id_columns, "churn_label", *features.MODEL_INPUTS)
    )
