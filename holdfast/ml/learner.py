"""Common interfaces for classifiers and the estimators that fit them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from holdfast.functions.expressions import flag
from holdfast.ml.dataset import TrainingRows
from holdfast.ml.predictions import PREDICTS_CHURN
from holdfast.session import map_concurrently


class Classifier(Protocol):
    def score(self, rows: DataFrame, name: str = "churn_probability") -> DataFrame:
        """Add the churn probability predicted from the ``features`` column."""


class Learner(ABC):
    """Base class for estimators, which hold hyperparameters and fit a classifier."""

    @abstractmethod
    def fit(self, training: TrainingRows) -> Classifier:
        """Fit a classifier on all training rows."""

    def fit_without(
        self, training: TrainingRows, folds: Sequence[int]
    ) -> list[Classifier]:
        """Fit one classifier for each of ``folds``, holding that fold out."""
        return map_concurrently(
            training.rows.sparkSession,
            lambda fold: self.fit(training.without(fold)),
            folds,
        )

    def correct_by_fold(
        self, training: TrainingRows, folds: Sequence[int]
    ) -> list[int]:
        """Count correct predictions on each fold, using a classifier trained on the other folds."""

        def count_correct(pair: tuple[int, Classifier]) -> int:
            fold, classifier = pair
            scored_df = classifier.score(training.fold(fold))
            return scored_df.where(f"{flag(PREDICTS_CHURN)} = churn_label").count()

        classifiers = self.fit_without(training, folds)
        return map_concurrently(
            training.rows.sparkSession, count_correct, zip(folds, classifiers)
        )
