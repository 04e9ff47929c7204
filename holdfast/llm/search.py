"""Exact top-k inner product search with pivot-based pruning (LAESA; Mico, Oncina and Vidal, 1994).

Each vector's distances to a few dozen pivots are precomputed. By the triangle inequality, the maximum
difference between a query's and a candidate's pivot distances is a lower bound on their distance, which
gives an upper bound on their inner product. Candidates are scored in descending order of upper bound,
until the next bound is below the k-th best score.

Vectors are partitioned into cells by nearest pivot, and cells are hashed into blocks of bounded size. A
query first probes one block of its own cell. The k-th score there is a threshold that prunes whole cells
before the shuffle, as well as most candidates in the remaining blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    floor,
    forall,
    transform,
    when,
)

from holdfast.functions.expressions import with_columns, literals, aliased_columns
from holdfast.llm.arrays import RaggedArray
from holdfast.operators.dedupe import first_per_key
from holdfast.session import spill
from holdfast.settings import SEED

TILE_KEYS = ("cell", "block", "batch")
# Upper bounds are padded by this fraction of the squared distances to absorb rounding error.
ROUNDING_TOLERANCE = 1e-5
# Inner products are exact in float32 and int64 when the product of the norms is below these limits.
EXACT_IN_FLOAT32 = 2.0**23
EXACT_IN_INT64 = 2.0**63


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if any is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to matrix rows, zero-padded or truncated to ``width``."""
    rows = RaggedArray.of_lists(
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    )
    matrix = np.zeros((len(rows), rows.lengths.max(initial=width)), rows.values.dtype)
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix[:, :width]


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal from the origin, whose distances are the vector norms."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < num_pivots:
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()] if len(sample) else pivots[0])
    return np.array(pivots)


class PivotTable:
    """One block of candidates with their pivot distances. ``scored`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.scored = 0
        self.floats = vectors.astype(np.float32)
        self.by_pivot = np.ascontiguousarray(distances.T, np.float32)
        self.squared_lengths = self.by_pivot[0] ** 2
        self.longest = distances[:, 0].max(initial=0)
        self.farthest = distances.max(initial=0)
        self.gaps = np.empty_like(self.by_pivot)

    def best(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: float,
        excluded_id: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores at or above ``min_score``, breaking ties by smaller id."""
        if distances[0] * self.longest >= EXACT_IN_INT64:
            raise OverflowError("inner products of these vectors may not fit 64 bits")
        vectors = (
            self.floats
            if distances[0] * self.longest < EXACT_IN_FLOAT32
            else self.vectors
        )
        query = query.astype(vectors.dtype)
        upper_bounds = self._ceilings(distances)
        pending = np.flatnonzero(upper_bounds >= min_score)
        if excluded_id is not None:
            pending = pending[self.ids[pending] != excluded_id]
        pending = pending[np.argsort(-upper_bounds[pending])]
        ids = self.ids[:0]
        scores = np.zeros(0, np.int64)
        batch_size = 4 * k
        while len(pending) and upper_bounds[pending[0]] >= min_score:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch = batch[upper_bounds[batch] >= min_score]
            batch_scores = (vectors.take(batch, axis=0) @ query).astype(np.int64)
            self.scored += len(batch)
            eligible = batch_scores >= min_score
            ids = np.append(ids, self.ids[batch[eligible]])
            scores = np.append(scores, batch_scores[eligible])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(top_k) == k:
                min_score = float(scores[-1])
        return ids, scores

    def _ceilings(self, distances: np.ndarray) -> np.ndarray:
        np.subtract(self.by_pivot, distances.astype(np.float32)[:, None], out=self.gaps)
        lower_bounds = np.abs(self.gaps, out=self.gaps).max(axis=0)
        margin = ROUNDING_TOLERANCE * max(self.farthest, distances.max()) ** 2
        return (self.squared_lengths - lower_bounds**2) / 2 + np.float32(
            distances[0] ** 2 / 2 + margin
        )


@dataclass(frozen=True)
class PivotIndex:
    """A search index over integer vectors.

    Input DataFrames have ``vec_id`` and ``vector``; other columns are ignored. Rows with a null id,
    vector or component are dropped, and the rest are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded. The result is empty if there are no candidates or no queries.
    """

    #: ``vec_id``, ``vector``, its ``distances`` to the pivots and its ``cell``.
    table: DataFrame
    pivots: np.ndarray
    #: For each cell: its block count, and its minimum and maximum distance to each pivot.
    blocks: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    block_rows: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        pivots: int = 32,
        sample_rows: int = 4096,
        block_rows: int = 8192,
    ) -> PivotIndex:
        """Index all rows. Pivots are chosen from ``sample_rows`` of them, which affects speed only."""
        if pivots < 2:
            raise ValueError("at least two pivots are needed")
        cleaned = spill(_clean_vectors(vectors))
        num_rows, dim = cleaned.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 0)"
        ).first()
        sample = (
            cleaned.sample(min(1.0, sample_rows / max(num_rows, 1)), SEED)
            .limit(sample_rows)
            .toArrow()
        )
        pivot_vectors = choose_pivots(_to_padded_matrix(sample["vector"], dim), pivots)
        num_cells = min(pivots - 1, num_rows // block_rows + 1)
        table = spill(_assign_cells(cleaned, pivot_vectors, num_cells))

        block_counts, (min_dists, max_dists) = np.zeros(num_cells, np.int64), np.zeros(
            (2, num_cells, pivots)
        )
        ranges = [
            array(*(agg(col("distances")[p]) for p in range(pivots)))
            for agg in (F.min, F.max)
        ]
        for cell, size, low, high in (
            table.groupBy("cell").agg(count("*"), *ranges).collect()
        ):
            block_counts[cell], min_dists[cell], max_dists[cell] = (
                math.ceil(size / block_rows),
                low,
                high,
            )
        return cls(table, pivot_vectors, block_counts, min_dists, max_dists, block_rows)

    def search(
        self, queries: DataFrame, k: int, exclude_own_id: bool = False
    ) -> DataFrame:
        """Find up to ``k`` vectors with the highest inner product per query, breaking ties by smaller id.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_rows = spill(
            _assign_cells(_clean_vectors(queries), self.pivots, len(self.blocks))
        )
        num_batches = query_rows.count() // self.block_rows + 1
        query_rows = with_columns(
            query_rows.withColumnRenamed("vec_id", "query_id"),
            batch=f"pmod(hash(query_id), {num_batches})",
            excluded="query_id" if exclude_own_id else "bigint(NULL)",
        )
        initial_probes = with_columns(query_rows, block="0", floor="double('-inf')")
        initial_hits = spill(self._visit(initial_probes, k, num_batches, "block = 0"))
        min_scores = initial_hits.groupBy("query_id").agg(
            *aliased_columns(floor=f"if(count(*) = {k}, min(score), NULL)")
        )
        query_rows = with_columns(
            query_rows.join(min_scores, "query_id", "left"),
            floor="coalesce(floor, double('-inf'))",
        )
        hits = initial_hits.unionByName(
            self._visit(self._onward(query_rows), k, num_batches, "true")
        )
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return hits.selectExpr("query_id", rank, "vec_id", "score").where(
            f"rank <= {k}"
        )

    @property
    def _blocks_of_cell(self) -> str:
        return f"array({literals(self.blocks.tolist())})[cell]"

    def _onward(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per unprobed block in cells that could meet its score threshold."""
        nonempty_cells = np.flatnonzero(self.blocks)
        min_dists = self.nearest
        max_dists = self.farthest

        @arrow_udf("array<int>")
        def find_candidate_cells(
            distance_lists: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            distances = _to_padded_matrix(distance_lists, min_dists.shape[1])
            margin = (
                ROUNDING_TOLERANCE
                * np.maximum(distances.max(axis=1), max_dists.max()) ** 2
            )
            is_candidate = np.zeros((len(distances), len(min_dists)), bool)
            for cell in nonempty_cells:
                range_gaps = np.maximum(
                    min_dists[cell] - distances, distances - max_dists[cell]
                )
                lower_bounds = range_gaps.max(axis=1, initial=0)
                upper_bounds = (
                    distances[:, 0] ** 2 + max_dists[cell, 0] ** 2 - lower_bounds**2
                ) / 2 + margin
                is_candidate[:, cell] = upper_bounds >= min_scores.to_numpy()
            return RaggedArray.of_lengths(
                is_candidate.nonzero()[1].astype(np.int32), is_candidate.sum(axis=1)
            ).to_lists()

        probes = queries.withColumnRenamed("cell", "home")
        probes = probes.withColumn(
            "cell", explode(find_candidate_cells("distances", "floor"))
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence(0, {self._blocks_of_cell} - 1)) AS block"
        )
        return probes.where("cell <> home OR block > 0")

    def _visit(
        self, probes: DataFrame, k: int, num_batches: int, block_filter: str
    ) -> DataFrame:
        """Return each query's top ``k`` candidates per probed block, processing queries in batches."""
        num_pivots, dim = self.pivots.shape

        def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
            vectors = _to_padded_matrix(block["vector"], dim)
            distances = _to_padded_matrix(block["distances"], num_pivots)
            table = PivotTable(block["vec_id"].to_numpy(), vectors, distances)
            query_args = zip(
                _to_padded_matrix(queries["vector"], dim),
                _to_padded_matrix(queries["distances"], num_pivots),
                queries["floor"].to_pylist(),
                queries["excluded"].to_pylist(),
            )
            results = [
                np.array(table.best(query, dists, k, min_score, excluded_id))
                for query, dists, min_score, excluded_id in query_args
            ]
            ids, scores = np.concatenate([np.zeros((2, 0), np.int64), *results], axis=1)
            query_ids = np.repeat(
                queries["query_id"].to_numpy(), [hits.shape[1] for hits in results]
            )
            return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

        blocks = with_columns(
            self.table, block=f"pmod(hash(vec_id), {self._blocks_of_cell})"
        ).where(block_filter)
        tiles = blocks.selectExpr(
            "*", f"explode(sequence(0, {num_batches - 1})) AS batch"
        ).groupBy(*TILE_KEYS)
        schema = "query_id long, vec_id long, score long"
        return (
            probes.groupBy(*TILE_KEYS).cogroup(tiles).applyInArrow(search_tile, schema)
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    df = df.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return first_per_key(df, ["vec_id"], "vector DESC")


def _assign_cells(df: DataFrame, pivots: np.ndarray, num_cells: int) -> DataFrame:
    """Add pivot ``distances`` and ``cell``: the nearest of the first ``num_cells`` pivots after the origin."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(
                np.float64
            )
            distances = np.column_stack(
                [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
            )
            distance_lists = RaggedArray.of_lengths(
                distances.ravel(), np.full(len(vectors), len(pivots))
            ).to_lists()
            cell = pa.array(distances[:, 1 : num_cells + 1].argmin(axis=1), pa.int32())
            yield batch.append_column("distances", distance_lists).append_column(
                "cell", cell
            )

    return df.mapInArrow(
        assign_batches,
        "vec_id long, vector array<long>, distances array<double>, cell int",
    )
