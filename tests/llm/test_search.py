"""Tests for pivot-based vector search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from holdfast.llm.queries import nearest_embeddings
from holdfast.llm.search import PivotIndex, PivotTable, choose_pivots, quantise
from holdfast.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, run_sql
from tests.llm.made_up_texts import create_df, with_conflicting_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def generate_clustered_vectors(count: int, dim: int = 6) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.integers(-60, 60, (12, dim))
    return centres[rng.integers(12, size=count)] + rng.integers(-3, 4, (count, dim))


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


def test_nearest_embeddings_match_sql_definition(spark, sample_dir):
    expected = run_sql(
        load_sql_definition("nearest_embeddings"), sample_dir, ["embeddings"]
    )
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)


def test_search_is_exact_on_skewed_data_across_cells_blocks_and_batches(
    spark, cluster_plans
):
    matrix = generate_clustered_vectors(600)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = with_conflicting_columns(
        create_df(spark, vectors.items(), VECTOR_SCHEMA)
    )
    index = PivotIndex.of(vectors_df, pivots=8, sample_rows=100, block_rows=64)
    assert index.blocks.max() > 2
    result_df = index.search(vectors_df.where("vec_id % 5 = 0"), 7, exclude_own_id=True)
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, range(0, 600, 5), 7
    )


def test_search_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_vectors = {
        0: [1, 2, 3],
        1: [],
        2: [5],
        3: [0, 0, 0],
        4: [-(10**9), 10**9 + 1, 7],
        5: [10**9, 3, 1],
        6: [2, 2],
    }
    invalid_rows = [
        (7, None),
        (8, [1, None, 1]),
        (None, [9, 9, 9]),
        (6, [1, 9]),
        (0, [1, 2, 3]),
    ]
    vectors_df = create_df(
        spark, [*valid_vectors.items(), *invalid_rows], VECTOR_SCHEMA
    )
    result_df = PivotIndex.of(vectors_df).search(vectors_df, 20, exclude_own_id=True)
    assert sorted(result_df.collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 20
    )


def test_empty_index_returns_no_results(spark):
    index = PivotIndex.of(create_df(spark, [], VECTOR_SCHEMA))
    assert (
        index.search(create_df(spark, [(1, [1, 2])], VECTOR_SCHEMA), 3).collect() == []
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.51, -0.01], [1.0, math.nan], [-math.inf], [None], None]
    vectors_df = create_df(
        spark,
        enumerate(vectors),
        pa.schema({"id": pa.int64(), "v": pa.list_(pa.float32())}),
    )
    actual = dict(vectors_df.select("id", quantise(col("v"), 64)).collect())
    assert actual == {0: [32, -1]} | dict.fromkeys(range(1, 5))


def test_search_prunes_most_candidates():
    matrix = generate_clustered_vectors(5000)
    distances = np.linalg.norm(
        matrix[:, None] - choose_pivots(matrix[:500], 16), axis=2
    )
    table = PivotTable(np.arange(5000), matrix, distances)
    for query_id in range(50):
        _, scores = table.best(
            matrix[query_id], distances[query_id], 10, -math.inf, None
        )
        assert scores.tolist() == sorted(matrix @ matrix[query_id], reverse=True)[:10]
    assert table.scored < 0.2 * 50 * 5000


def test_scores_exceeding_int64_raise_overflow_error():
    vector = np.array([[2**40, 2**40]])
    distances = np.linalg.norm(vector[:, None] - choose_pivots(vector, 2), axis=2)
    with pytest.raises(OverflowError):
        PivotTable(np.arange(1), vector, distances).best(
            vector[0], distances[0], 1, -math.inf, None
        )
