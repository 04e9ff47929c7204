"""Model selection: classifier comparison, cross-validation, tuning and ensembling.

Independent fits are submitted concurrently so that they share the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.expressions import with_columns, flag, literal
from holdfast.ml.boosting import AdaBoost, GradientBoosting
from holdfast.ml.dataset import Dataset, TrainingRows
from holdfast.ml.evaluation import metrics
from holdfast.ml.forests import Forest, ForestModel, count_correct_by_params
from holdfast.ml.large_forests import LargeForest
from holdfast.ml.learner import Classifier, Learner
from holdfast.ml.linear import Logistic
from holdfast.ml.model import SoftVote
from holdfast.ml.predictions import PREDICTS_CHURN
from holdfast.operators.sets import create_literal_df, union_all
from holdfast.session import map_concurrently, spill

CANDIDATE_LEARNERS: Mapping[str, Learner] = {
    "Random Forest": Forest(
        num_trees=300, max_depth=15, min_split_rows=5, min_leaf_rows=2
    ),
    "HistGradientBoosting": GradientBoosting(
        num_trees=300, max_depth=10, min_leaf_rows=20
    ),
    "Gradient Boosting": GradientBoosting(num_trees=200, max_depth=6, subsample=0.8),
    "Extra Trees": Forest(num_trees=300, max_depth=15, min_split_rows=5, bins=None),
    "AdaBoost": AdaBoost(num_trees=200),
    "Logistic Regression": Logistic(),
}
FOREST_GRID = tuple(Forest(*params) for params in product((300, 400), (15, 20), (3, 5)))
VOTE_WEIGHTS = (3, 2, 1)
VOTERS = ("first", "second", "third")


def fit_all(
    training: TrainingRows, learners: Mapping[str, Learner]
) -> dict[str, Classifier]:
    spark = training.rows.sparkSession
    return dict(
        zip(
            learners,
            map_concurrently(
                spark, lambda learner: learner.fit(training), learners.values()
            ),
        )
    )


def predictions(scored_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the churn probability and predicted label for scored training and test rows."""
    base_columns = "unified_customer_id", "churn_label", "split"
    return with_columns(
        scored_df.selectExpr(*base_columns, *extra_columns, "churn_probability"),
        churn_prediction=flag(PREDICTS_CHURN),
    )


def score_with_classifiers(
    df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Score ``df`` with each classifier, returning one row per customer and ``model``."""

    def score(name: str) -> DataFrame:
        scored_df = classifiers[name].score(df)
        return spill(
            scored_df.selectExpr(
                "churn_label", f"{literal(name)} AS model", "churn_probability"
            )
        )

    return union_all(map_concurrently(df.sparkSession, score, classifiers))


def compare_classifiers(
    dataset: Dataset, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Return each classifier's test metrics, ranked by accuracy."""
    metrics_df = metrics(score_with_classifiers(dataset.test, classifiers), ["model"])
    return with_columns(
        metrics_df, accuracy_rank="rank() OVER (ORDER BY accuracy DESC)"
    )


def build_leaderboard(
    dataset: Dataset, classifiers: Mapping[str, Classifier]
) -> list[dict]:
    """Collect each classifier's test metrics, sorted by accuracy and then ROC AUC, both descending."""
    return rank_models(score_with_classifiers(dataset.test, classifiers))


def rank_models(scored_df: DataFrame) -> list[dict]:
    """Rank models as in :func:`build_leaderboard`, given test rows from :func:`score_with_classifiers`."""
    rows = metrics(scored_df, ["model"]).collect()
    if not rows:
        raise ValueError("There are too few labelled customers to hold out a test set.")
    rows.sort(key=lambda row: (-row.accuracy, -(row.roc_auc or 0), row.model))
    return [row.asDict() for row in rows]


def build_voting_ensemble(
    classifiers: Mapping[str, Classifier], ranked_names: Sequence[str]
) -> SoftVote:
    """Build a weighted soft-voting ensemble from the top-ranked classifiers."""
    return SoftVote(
        [classifiers[name] for name in ranked_names[: len(VOTE_WEIGHTS)]], VOTE_WEIGHTS
    )


def predict_with_vote_details(
    dataset: Dataset, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Return the voting ensemble's predictions, with each member's name and probability."""
    ranked_names = [row["model"] for row in build_leaderboard(dataset, classifiers)]
    probability_columns = [f"{voter}_probability" for voter in VOTERS]
    scored_df = build_voting_ensemble(classifiers, ranked_names).score_openly(
        dataset.rows, "churn_probability", probability_columns
    )
    model_name_exprs = (
        f"{literal(name)} AS {voter}_model" for voter, name in zip(VOTERS, ranked_names)
    )
    return predictions(scored_df, *model_name_exprs, *probability_columns)


def cross_validate(
    dataset: Dataset, learners: Mapping[str, Learner] = CANDIDATE_LEARNERS
) -> DataFrame:
    """Return each learner's accuracy per fold of the training set, with its mean and standard deviation."""
    spark = dataset.rows.sparkSession
    training = dataset.training
    training_by_fold = {fold: training.without(fold) for fold in training.folds}
    correct_counts = map_concurrently(
        spark,
        lambda learner: learner.correct_by_fold(training, training.folds),
        learners.values(),
    )
    records = (
        {
            "model": name,
            "fold": fold,
            "fold_rows": training.size - fold_training.size,
            "fold_churned": training.churned - fold_training.churned,
            "correct": correct,
        }
        for name, correct_by_fold in zip(learners, correct_counts)
        for (fold, fold_training), correct in zip(
            training_by_fold.items(), correct_by_fold
        )
    )
    count_casts = {
        name: f"bigint({name})" for name in ("fold_rows", "fold_churned", "correct")
    }
    return with_columns(
        with_columns(
            create_literal_df(spark, records),
            **count_casts,
            accuracy="correct / fold_rows",
        ),
        cv_mean="avg(accuracy) OVER (PARTITION BY model)",
        cv_std="stddev_pop(accuracy) OVER (PARTITION BY model)",
    )


@dataclass(frozen=True)
class GridSearch:
    """Cross-validation accuracy per forest parameter combination, and the best model refitted on all folds."""

    accuracies: Mapping[Forest, float]
    best: Forest
    classifier: ForestModel | LargeForest

    @classmethod
    def run(cls, dataset: Dataset, grid: Sequence[Forest] = FOREST_GRID) -> GridSearch:
        """Run a grid search over ``num_trees``, ``max_depth`` and ``min_split_rows``."""
        training = dataset.training
        fold_sizes = [
            [training.size - training.without(fold).size] for fold in training.folds
        ]
        fold_accuracies = np.divide(
            count_correct_by_params(training, training.folds, grid), fold_sizes
        )
        accuracies = dict(zip(grid, fold_accuracies.mean(axis=0).tolist()))
        best = max(grid, key=accuracies.get)
        return cls(accuracies, best, best.fit(training))

    def report(self, dataset: Dataset) -> DataFrame:
        """Return one row per parameter combination; only the best is evaluated on the test set."""
        (test_metrics,) = build_leaderboard(dataset, {"best": self.classifier})
        records = (
            {
                "num_trees": params.num_trees,
                "max_depth": params.max_depth,
                "min_split_rows": params.min_split_rows,
                "cv_accuracy": accuracy,
                "is_best": params == self.best,
                "test_accuracy": (
                    test_metrics["accuracy"] if params == self.best else None
                ),
            }
            for params, accuracy in self.accuracies.items()
        )
        return create_literal_df(dataset.rows.sparkSession, records)
