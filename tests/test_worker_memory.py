"""Test that tasks load only what they need, since reused Python workers keep it in memory."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from holdfast.ml.blocks import load_blocks
from tests.test_learners import (
    INPUTS,
    LABELS,
    generate_classification_data,
    build_training_rows,
)

LIST_MODULES_SCRIPT = (
    "import pickle, sys; pickle.load(sys.stdin.buffer); print(*sys.modules)"
)


@pytest.fixture(scope="module")
def training(spark):
    return build_training_rows(spark, INPUTS, LABELS)


def test_load_blocks_transfers_partition_in_small_batches(spark, monkeypatch):
    inputs, labels = generate_classification_data(25_500, seed=7)
    training = build_training_rows(spark, inputs, labels)
    captured_dfs = []
    map_in_arrow = type(training.rows).mapInArrow

    def spy_map_in_arrow(*args):
        captured_dfs.append(map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(type(training.rows), "mapInArrow", spy_map_in_arrow)
    (blocks,) = load_blocks(training, [1, 2], None).collect()
    for fold in 1, 2:
        train_mask = np.arange(len(labels)) % 3 + 1 != fold
        rows = zip(blocks[fold].inputs.tolist(), blocks[fold].labels)
        assert sorted(rows) == sorted(
            zip(inputs[train_mask].tolist(), labels[train_mask])
        )
    assert captured_dfs[0].selectExpr("max(length(inputs))").first()[0] < 64 << 10
