"""Compare the distributed operators with single-machine reference implementations."""

import random

import numpy as np
import pytest

from holdfast.functions.expressions import aliased_columns
from holdfast.operators import distribution as stats
from holdfast.operators.graphs import ancestor_closure, connected_components
from holdfast.operators.joins import left_join_salting_nulls, with_group_totals
from holdfast.operators.ordered import RangePartitionedRows
from tests.comparison import assert_same_rows, index_by_key

pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(2000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 37) AS key", "id % 11 AS amount"
    )


def test_range_partitioned_rows_match_window_functions(skewed):
    ordered = RangePartitionedRows.of(skewed, ["key"], ["id"])
    lag_and_lead = ordered.previous("before", "amount"), ordered.following(
        "after", "amount"
    )
    ordered = ordered.adding(*lag_and_lead, ordered.total("amount"))
    window = "OVER (PARTITION BY key ORDER BY id)"
    expected_df = skewed.selectExpr(
        "*",
        f"lag(amount) {window} AS before",
        f"lead(amount) {window} AS after",
        f"sum(amount) {window} AS amount_so_far",
        "sum(amount) OVER (PARTITION BY key) AS amount_total",
    )
    assert_same_rows(ordered.rows.select(*expected_df.columns), expected_df)


def test_hot_key_is_split_across_range_partitions(skewed):
    partitioned_df = RangePartitionedRows.of(skewed, ["key"], ["id"]).sliced
    assert partitioned_df.where("key = 0").select("_slice").distinct().count() >= 3


def test_group_totals_match_window_functions_and_distribute_hot_key(skewed):
    totals_df = with_group_totals(
        skewed, ["key"], "id", total=("sum", "amount"), first=("min", "id")
    )
    expected_df = skewed.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY key) AS total",
        "min(id) OVER (PARTITION BY key) AS first",
    )
    assert_same_rows(totals_df.select(*expected_df.columns), expected_df)
    assert (
        totals_df.where("key = 0").selectExpr("spark_partition_id()").distinct().count()
        > 4
    )


def test_left_join_never_matches_salted_null_keys(spark):
    left_df = spark.sql("SELECT * FROM VALUES ('a', 'x'), (NULL, 'a') AS rows(key, id)")
    right_df = spark.sql("SELECT * FROM VALUES ('a', 1), (NULL, 2) AS sums(key, total)")
    joined = index_by_key(
        left_join_salting_nulls(left_df, right_df, "key", spread_by="id"), "id"
    )
    assert {row_id: row["total"] for row_id, row in joined.items()} == {
        "x": 1,
        "a": None,
    }


def test_distribution_statistics_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "smooth": [rng.gauss(1e6, 1) for _ in range(501)],
        "tied": [float(rng.choice([0, 0, 0, 1, 999])) for _ in range(400)] + [None] * 7,
        "pair": [1.0, 2.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    ranked_df = stats.compute_distribution(
        spark.createDataFrame(rows, "name string, value double"), ["name"]
    )
    fractions = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    measures = {
        name: stats.percentile(fraction) for name, fraction in fractions.items()
    }
    measures |= {
        "mean": stats.MEAN,
        "std": stats.SAMPLE_STD,
        "missing": stats.MISSING_COUNT,
    }
    actual = index_by_key(
        ranked_df.groupBy("name").agg(*aliased_columns(**measures)), "name"
    )
    for name, values in groups.items():
        non_null = np.array([value for value in values if value is not None])
        quantiles = np.quantile(non_null, list(fractions.values()))
        expected = [
            *quantiles,
            non_null.mean(),
            non_null.std(ddof=1),
            len(values) - len(non_null),
        ]
        assert [actual[name][measure] for measure in measures] == pytest.approx(
            expected, rel=1e-9
        )


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((2000, n) for n in range(1000, 1300)), (7, 7)]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500)]
    components = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1300), 2000], 1000
    )
    assert components == expected | {501: 500, 502: 500}


def test_ancestor_closure_of_random_hierarchy_with_cycles(spark):
    rng = random.Random(8)
    parents = {
        node: rng.choice([node - 1, node - 1, node - 1, rng.randrange(70)])
        for node in range(60)
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    closure_df = ancestor_closure(
        spark.createDataFrame(parents.items(), "node long, parent long")
    )
    assert sorted(map(tuple, closure_df.collect())) == sorted(expected)
