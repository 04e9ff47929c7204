"""Tests that training and scoring avoid recomputation, excess memory use and unnecessary data movement."""

import tracemalloc
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from holdfast.ml import blocks, forests, large_forests, selection
from holdfast.ml.dataset import build_model_inputs
from holdfast.ml.forests import Forest
from holdfast.ml.predictions import CUSTOMER_COLUMNS, predict_with_rules
from holdfast.ml.scoring import FOREST_MODEL_NAME, score_customers, train_fallback
from holdfast.ml.training import train
from holdfast.ml.trees import ROOT, TrainingBlock, Tree
from holdfast.monitoring.drift import retrain_on_drift
from holdfast.streaming.scores import LivePredictions
from holdfast.warehouse.models import Warehouse
from tests.comparison import get_query_plan
from tests.test_learners import INPUTS, LABELS, build_training_rows


def build_block(features, labels):
    row_seeds = np.arange(len(labels), dtype=np.uint64)
    margins = np.linspace(-3, 3, len(labels))
    return TrainingBlock(features, labels, row_seeds, margins)


def build_reference_tree(builder, block):
    """Build the first tree from full histograms at every level, as a reference implementation."""
    row_stats = builder.criterion.measures(block, 0)
    levels = []
    nodes = np.array([ROOT])
    row_node_ids = np.full(len(block.labels), ROOT)
    while len(nodes):
        rows = np.flatnonzero(np.isin(row_node_ids, nodes) & (row_stats[0] > 0))
        groups = np.searchsorted(nodes, row_node_ids[rows])
        ranges = (
            None
            if builder.bins
            else builder.ranges(block.inputs, rows, groups, len(nodes))
        )
        candidates = builder.candidates(0, nodes, block.inputs.shape[1], ranges)
        levels.append(
            builder.split(
                candidates,
                builder.histograms(block.inputs, row_stats, rows, groups, candidates),
            )
        )
        tree = Tree.joined(levels)
        nodes = tree.ids[builder.open_leaves(tree) & (tree.ids > nodes[-1])]
        row_node_ids = tree.ids[tree.leaves(block.inputs)]
    return tree


@pytest.fixture(scope="module")
def training(spark):
    return build_training_rows(spark, INPUTS, LABELS, tasks=2)


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    return Warehouse.open(spark, awkward_dir)


@pytest.fixture(scope="module")
def customers(warehouse):
    return build_model_inputs(warehouse)


def test_tiling_bounds_tile_size_and_minimizes_replication():
    assert large_forests.tiling(0, 300, 6) == (1, 1)
    assert large_forests.tiling(20_000, 1_500_000, 6) == (1, 6)
    assert large_forests.tiling(100_000, 1_500_000, 6) == (2, 3)
    assert large_forests.tiling(100_000, 150_000, 6) == (6, 1)
    assert large_forests.tiling(6_000_000, 9_000_000, 12) == (30, 5)


def test_tiled_scoring_uses_one_task_per_tile_and_all_trees(training, monkeypatch):
    monkeypatch.setattr(forests, "MAX_MLLIB_NODES", 0)
    forest = Forest(3, 4).fit(training)
    single_tile_scores = sorted(forest.score(training.rows).collect())
    monkeypatch.setattr(large_forests, "tiling", lambda *_: (2, 4))
    scored_df = forest.score(training.rows)
    assert "hashpartitioning(tile" not in get_query_plan(scored_df)
    assert sorted(scored_df.collect()) == single_tile_scores


@pytest.fixture
def carried(monkeypatch):
    """Force the fallback model to be a ``LargeForest`` and record the passthrough columns it spills."""
    passthrough_columns = set()
    original_spill = large_forests.spill

    def spill_spy(df):
        passthrough_columns.update({*df.columns} - {"features", "_row"})
        return original_spill(df)

    monkeypatch.setitem(selection.CANDIDATE_LEARNERS, FOREST_MODEL_NAME, Forest(2, 2))
    monkeypatch.setattr(forests, "MAX_MLLIB_NODES", 0)
    monkeypatch.setattr(large_forests, "spill", spill_spy)
    return passthrough_columns
