"""Tests for each learner on small synthetic datasets, checked against brute force or held-out data."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from holdfast.ml.blocks import compute_bin_edges
from holdfast.ml.dataset import NO_FOLD, TrainingRows
from holdfast.ml.forests import Forest, count_correct_by_params
from holdfast.ml.learner import Learner
from holdfast.ml.trees import NO_SPLIT, sigmoid
from holdfast.session import materialize
from tests.comparison import get_query_plan, roc_auc


def generate_classification_data(num_rows, seed):
    """Generate features and labels with one linear effect, one pairwise interaction and one constant feature."""
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.integers(-5, 6, (num_rows, 4)), np.ones(num_rows)]
    ).astype(float)
    logits = 0.6 * features[:, 0] + 0.4 * features[:, 1] * features[:, 2] - 1
    return features, (rng.random(num_rows) < sigmoid(logits)).astype(np.int32)


def build_training_rows(spark, features, labels, tasks=1):
    columns = {
        "unified_customer_id": [f"c{n}" for n in range(len(labels))],
        "churn_label": labels,
        "fold": np.arange(len(labels)) % 3 + 1,
        "features": features.tolist(),
    }
    return TrainingRows.of(
        materialize(spark.createDataFrame(pa.table(columns)).repartition(tasks))
    )


def predict_probabilities(spark, classifier, features):
    df = spark.createDataFrame(pa.table({"features": features.tolist()})).coalesce(1)
    return classifier.score(df).toArrow()["churn_probability"].to_numpy()


def fit_trees(forest, training):
    with forest.grown(training) as trees:
        return [tree for _, tree in trees.collect()]


INPUTS, LABELS = generate_classification_data(600, seed=1)
UNSEEN, UNSEEN_LABELS = generate_classification_data(600, seed=2)


@pytest.fixture(scope="module")
def training(spark):
    return build_training_rows(spark, INPUTS, LABELS)


def test_forest_scoring_averages_leaf_probabilities_in_jvm(spark, training):
    forest = Forest(12, 5, min_split_rows=30, min_leaf_rows=8)
    trees = fit_trees(forest, training)
    model = forest.fit(training)
    assert (
        len({tuple(tree.threshold) for tree in trees}) == model.trees.getNumTrees == 12
    )
    assert max(tree.depth.max() for tree in trees) == 5
    assert all(
        tree.size.min() >= 8 and tree.size[tree.feature != NO_SPLIT].min() >= 30
        for tree in trees
    )
    leaf_sums = [tree.sums[tree.leaves(UNSEEN)] for tree in trees]
    expected = np.mean(
        [sums[:, 2] / sums[:, 1:].sum(axis=1) for sums in leaf_sums], axis=0
    )
    assert predict_probabilities(spark, model, UNSEEN) == pytest.approx(expected)
    assert "Python" not in get_query_plan(model.score(training.rows))


def test_extra_trees_use_random_thresholds_and_split_impure_nodes(training):
    trees = fit_trees(Forest(200, 30, min_split_rows=5, bins=None), training)
    root_thresholds = np.array([tree.threshold[0] for tree in trees])
    assert (
        len(set(root_thresholds)) == 200
        and -5 < root_thresholds.min() < -4
        and 4 < root_thresholds.max() < 5
    )
    for tree in trees[:10]:
        assert tree.sums[0] == pytest.approx([600, 300, 300])
        leaf_indices = tree.leaves(INPUTS)
        for mask in (
            leaf_indices == leaf for leaf in np.flatnonzero(tree.feature == NO_SPLIT)
        ):
            assert (
                0 < mask.sum() < 5
                or np.ptp(LABELS[mask]) == 0
                or not np.ptp(INPUTS[mask], axis=0).any()
            )


def test_bin_edges_use_distinct_values_or_exact_quantiles(spark):
    features = np.column_stack([np.arange(100.0), np.arange(100) // 97])
    edges = compute_bin_edges(
        build_training_rows(spark, features, LABELS[:100], tasks=3), [NO_FOLD], 4
    )[NO_FOLD]
    assert [feature_edges.tolist() for feature_edges in edges] == [
        [24, 49, 74, np.inf],
        [0, np.inf],
    ]


def test_truncated_forest_scores_match_separately_fitted_forests(spark):
    training = build_training_rows(spark, INPUTS, LABELS, tasks=2)
    grid = [Forest(7, 2, 3), Forest(61, 6, 80), Forest(15, 6, 3)]
    (correct_counts,) = count_correct_by_params(training, [2], grid)
    assert correct_counts == [
        Learner.correct_by_fold(forest, training, [2])[0] for forest in grid
    ]
    assert len(set(correct_counts)) > 1
