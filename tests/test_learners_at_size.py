"""Tests that tree learners' shuffle volume, memory use and Spark job count do not scale with rows * trees."""

import uuid
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark import RDD

from holdfast.ml import forests, growing, large_forests
from holdfast.ml.features import Preprocessor
from holdfast.ml.forests import Forest, count_correct_by_params
from holdfast.ml.large_forests import LargeForest
from tests.test_learners import (
    INPUTS,
    LABELS,
    UNSEEN,
    generate_classification_data,
    build_training_rows,
    fit_trees,
)


@pytest.fixture(scope="module")
def training(spark):
    return build_training_rows(spark, INPUTS, LABELS, tasks=2)


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Count shuffled training rows and tree nodes, using one accumulator per RDD shuffle."""
    counters = []
    original_partition_by = RDD.partitionBy

    def count_items(value):
        if isinstance(value, (list, tuple)):
            return sum(map(count_items, value))
        return len(getattr(value, "labels", getattr(value, "ids", ())))

    def partition_by_spy(rdd, *args):
        counters.append(counter := spark.sparkContext.accumulator(0))
        return original_partition_by(
            rdd.map(lambda pair: counter.add(count_items(pair)) or pair), *args
        )

    monkeypatch.setattr(RDD, "partitionBy", partition_by_spy)
    return counters


def test_training_rows_are_shuffled_once_per_core(spark, shuffles):
    cores = spark.sparkContext.defaultParallelism
    trees = fit_trees(
        Forest(3 * cores, 3, bins=None),
        build_training_rows(spark, *generate_classification_data(60_000, seed=3)),
    )
    assert (
        len(trees) == 3 * cores
        and sum(counter.value for counter in shuffles) == 60_000 * cores
    )


def test_subtree_rows_are_shuffled_in_small_batches_of_trees(
    training, shuffles, monkeypatch
):
    monkeypatch.setattr(growing, "WAVE_BYTES", 40_000)
    forest = Forest(4, 3, bins=None)
    distributed_trees = fit_trees(forest, replace(training, task_rows=599))
    assert max(counter.value for counter in shuffles) <= 2 * len(LABELS)
    assert {tuple(tree.threshold) for tree in distributed_trees} == {
        tuple(tree.threshold) for tree in fit_trees(forest, training)
    }


def predict_in_input_order(spark, classifier, features):
    df = spark.createDataFrame(
        pa.table({"place": range(len(features)), "features": features.tolist()})
    )
    scored_df = classifier.score(df)
    assert scored_df.columns == ["place", "features", "churn_probability"]
    return scored_df.toArrow().sort_by("place")["churn_probability"].to_pylist()


@pytest.fixture(scope="module")
def both_forms(training):
    """Fit the same forest as an MLlib model and as a distributed table of trees."""
    mllib_forest = Forest(9, 6).fit(training)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forests, "MAX_MLLIB_NODES", 10)
        patch.delattr(forests.ForestModel, "load")
        return mllib_forest, Forest(9, 6).fit(training)


def test_large_forest_stays_distributed_and_matches_mllib(
    spark, both_forms, monkeypatch
):
    mllib_forest, large_forest = both_forms
    assert isinstance(large_forest, LargeForest)
    assert large_forest.importances() == pytest.approx(
        mllib_forest.importances(), abs=1e-14
    )
    single_tile_scores = predict_in_input_order(spark, large_forest, UNSEEN)
    assert single_tile_scores == pytest.approx(
        predict_in_input_order(spark, mllib_forest, UNSEEN), abs=1e-14
    )
    monkeypatch.setattr(large_forests, "TILE_ROWS", 300)
    monkeypatch.setattr(large_forests, "TILE_NODES", 300)
    assert predict_in_input_order(spark, large_forest, UNSEEN) == single_tile_scores


def test_large_forest_preserves_duplicates_and_handles_empty_input(
    training, both_forms
):
    _, large_forest = both_forms
    assert large_forest.score(training.rows.union(training.rows)).count() == 2 * len(
        LABELS
    )
    assert large_forest.score(training.rows.limit(0)).collect() == []


def test_forest_cross_validation_does_not_shuffle_trees(
    spark, training, shuffles, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    grid = [Forest(3, 2, 3), Forest(2 * cores, 4, 40)]
    correct_counts = count_correct_by_params(training, [2], grid)
    assert (
        sum(counter.value for counter in shuffles) == training.without(2).size * cores
    )
    monkeypatch.setattr(forests, "GROVE_NODES", 1)
    assert (
        count_correct_by_params(replace(training, task_rows=399), [2], grid)
        == correct_counts
    )


def count_spark_jobs(spark, action):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
