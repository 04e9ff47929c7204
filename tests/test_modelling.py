"""Tests for train/test splits and model comparison, tuning, persistence and retraining on realistic extracts."""

import json

import numpy as np
import pandas as pd
import pytest

from holdfast.ml import labels, selection, training
from holdfast.ml.dataset import Dataset, build_model_inputs
from holdfast.ml.features import MODEL_INPUTS
from holdfast.ml.forests import Forest
from holdfast.ml.predictions import predict_with_rules
from holdfast.warehouse.models import Warehouse
from tests.comparison import assert_same_rows, index_by_key, roc_auc

SMALL_GRID = [Forest(5, 2, 3), Forest(12, 2, 50), Forest(12, 5, 3)]


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir):
    return Warehouse.open(spark, sample_dir)


@pytest.fixture(scope="module")
def inputs(warehouse):
    return build_model_inputs(warehouse)


@pytest.fixture(scope="module")
def dataset(inputs):
    return Dataset.prepare(inputs)


@pytest.fixture(scope="module")
def classifiers(dataset):
    """Fit all six candidate models at full size."""
    return selection.fit_all(dataset.training, selection.CANDIDATE_LEARNERS)


def test_split_and_folds_are_exactly_stratified_by_label(dataset):
    for _, label_df in dataset.rows.toArrow().to_pandas().groupby("churn_label"):
        assert abs((label_df["split"] == "test").sum() - 0.2 * len(label_df)) < 1
        assert (label_df["fold"].isna() == (label_df["split"] == "test")).all()
        fold_sizes = label_df["fold"].value_counts()
        assert (
            sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_split_is_independent_of_partitioning(warehouse, dataset, cluster_plans):
    repartitioned_df = labels.with_split(
        labels.recorded_labels(warehouse).repartition(5)
    )
    assert_same_rows(repartitioned_df, dataset.rows.drop("features"))


def test_training_features_are_centred_and_scaled(dataset):
    matrix = np.array(dataset.training.rows.toArrow()["features"].to_pylist())
    q1, median, q3 = np.quantile(matrix, [0.25, 0.5, 0.75], axis=0)
    assert matrix.shape[1] == 35 and np.isfinite(matrix).all()
    assert median == pytest.approx(0) and set(np.round(q3 - q1, 9)) <= {0, 1}


def test_dataset_prepare_raises_without_labels(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled customers"):
        Dataset.prepare(build_model_inputs(Warehouse.open(spark, empty_dir)))


def test_all_candidates_predict_churn_on_test_set(dataset, classifiers):
    leaderboard = index_by_key(
        selection.compare_classifiers(dataset, classifiers), "model"
    )
    scored_df = (
        selection.score_with_classifiers(dataset.test, classifiers)
        .toArrow()
        .to_pandas()
    )
    assert len(leaderboard) == 6
    for name, model_df in scored_df.groupby("model"):
        is_correct = (model_df["churn_probability"] > 0.5) == model_df["churn_label"]
        row, auc = leaderboard[name], roc_auc(
            model_df["churn_label"], model_df["churn_probability"]
        )
        assert (row["accuracy"], row["roc_auc"]) == pytest.approx(
            (is_correct.mean(), auc)
        )
        assert auc > 0.75
        assert row["accuracy_rank"] == 1 + sum(
            other["accuracy"] > row["accuracy"] for other in leaderboard.values()
        )


def test_voting_ensemble_weights_top_three_models_by_accuracy_rank(
    dataset, classifiers
):
    scored_df = (
        selection.predict_with_vote_details(dataset, classifiers).toArrow().to_pandas()
    )
    voter_probs = scored_df[[f"{voter}_probability" for voter in selection.VOTERS]]
    assert scored_df["churn_probability"].to_numpy() == pytest.approx(
        voter_probs.to_numpy() @ [3, 2, 1] / 6
    )
    accuracies = (
        (voter_probs > 0.5)
        .eq(scored_df["churn_label"], axis=0)[scored_df["split"] == "test"]
        .mean()
    )
    assert accuracies.is_monotonic_decreasing


def test_grid_search_evaluates_only_best_params_on_test_set(dataset):
    report = selection.GridSearch.run(dataset, SMALL_GRID).report(dataset).collect()
    (best,) = [row for row in report if row.is_best]
    assert best.cv_accuracy == max(row.cv_accuracy for row in report)
    assert [row for row in report if row.test_accuracy is not None] == [best]
