"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. Sets that could reach the threshold are grouped by similarity into trees of bounded size.
3. Each tree is searched against itself and against candidate trees found by prefix filtering: with all
   sets in one global order, rarest shingle first, two matching sets share a shingle in their prefixes.

No step introduces false negatives. A near-duplicate cluster of any size is split across trees as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from holdfast.functions.expressions import explode_rows, aliased_columns
from holdfast.llm.arrays import RaggedArray
from holdfast.llm.corpus import select_documents_by_id, deduplicate_by_id, text_bytes
from holdfast.llm.shingles import find_shared_shingles, compute_shingle_stats
from holdfast.llm.signature_tree import SimilaritySearch
from holdfast.llm.spread import spill_and_clean_shuffle
from holdfast.operators.graphs import connected_components
from holdfast.operators.joins import salted_join, with_group_totals
from holdfast.session import spill

# Target number of shingles per tree. Each set counts as at least SET_LOAD shingles.
TREE_LOAD = 1 << 17
SET_LOAD = 128
GUESTS_PER_HOST = 32
# The bucket id (``lot``) of a tree that is compared only with itself.
SINGLETON = -1
OUTPUT_ROWS = 10_000

# Converts a similarity search and the document ids of its sets into output columns.
LinkEmitter = Callable[[SimilaritySearch, np.ndarray], Iterable[dict[str, np.ndarray]]]


@dataclass(frozen=True)
class JaccardJoin:
    """Links between documents whose shingle sets have ``100 * intersection >= percent * union``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    width yields one shingle of all its words. A null or blank text has no shingles and matches nothing.
    Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns
    are ignored. Empty input gives empty results.
    """

    #: ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same shingle set.
    classes: DataFrame
    #: Each ``tree`` id and its shingle ``sets``.
    trees: DataFrame
    #: The prefix shingles of each set, limited to those that occur in the prefixes of multiple trees.
    fronts: DataFrame
    percent: int

    @classmethod
    def of(cls, documents: DataFrame, width: int = 5, percent: int = 75) -> JaccardJoin:
        """Index the full texts of ``documents`` by their shingles of ``width`` words."""
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")
        texts = deduplicate_by_id(documents.select("doc_id", "text"))
        texts = texts.select(col("doc_id").cast("long"), text_bytes())
        shingle_stats = compute_shingle_stats(texts, width)
        by_digest = shingle_stats.where("size > 0").groupBy("digest")
        duplicates = by_digest.agg(
            *aliased_columns(first="min(doc_id)", copies="count(*)")
        ).where("copies > 1")
        sets = salted_join(shingle_stats, duplicates, ["digest"], "doc_id", "left")
        sets = spill_and_clean_shuffle(
            sets.selectExpr(
                "doc_id", "size", "draw", "coalesce(first, doc_id) AS class_id"
            )
        )
        distinct_sets = sets.where("size > 0 AND doc_id = class_id")
        trees = spill_and_clean_shuffle(
            _assign_trees(
                find_shared_shingles(
                    texts, shingle_stats, distinct_sets, width, percent
                ),
                percent,
            )
        )
        classes = sets.selectExpr("doc_id", "size AS n_shingles", "class_id")
        return cls(
            classes,
            trees,
            spill_and_clean_shuffle(_prefix_shingles(trees, percent)),
            percent,
        )

    def links(self) -> DataFrame:
        """Return every link between two classes: ``a`` < ``b``, ``intersection`` and ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster; :meth:`components` avoids this.
        """
        prefix_index = _aggregate_prefixes_by_tree(
            self.fronts.withColumn("label", col("doc_id"))
        )
        tree_groups = self._alone().unionByName(
            self._gathered(
                spill(_find_candidate_tree_pairs(prefix_index, prefix_index))
            )
        )
        matches = self._traverse(
            tree_groups, _emit_all_links, "a long, b long, intersection long"
        )
        for side, other_side in ("ab", "ba"):
            sizes = self.classes.selectExpr(
                f"doc_id AS {side}", f"n_shingles AS size_{side}"
            )
            matches = salted_join(matches, sizes, [side], other_side)
        jaccard = "intersection / (size_a + size_b - intersection) AS jaccard"
        return matches.selectExpr("a", "b", "intersection", jaccard)

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id`` and ``n_links``, the number of documents it matches."""
        class_sizes = self.classes.groupBy("class_id").agg(
            *aliased_columns(members="count(*)")
        )
        directed_links = self.links().selectExpr(
            explode_rows([{"own": "a", "class_id": "b"}, {"own": "b", "class_id": "a"}])
        )
        cross_class = salted_join(
            directed_links, class_sizes, ["class_id"], "own"
        ).selectExpr("own AS class_id", "members")
        within_class = class_sizes.selectExpr("class_id", "members - 1 AS members")
        counts = (
            cross_class.unionByName(within_class)
            .groupBy("class_id")
            .agg(*aliased_columns(n_links="sum(members)"))
        )
        return salted_join(self.classes, counts, ["class_id"], "doc_id").select(
            "doc_id", "class_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``class_id``.

        The first pass compares each tree only with itself and the centre tree of each prefix shingle, which
        connects a near-duplicate cluster in linear time. The second compares candidates still disconnected.
        """
        centre_pairs = spill(
            _deduplicate_pairs(
                self.fronts.where("tree <> centre").selectExpr(
                    "tree AS a", "centre AS b"
                )
            )
        )
        labels = connected_components(
            self._spanning_links(
                self._alone().unionByName(self._gathered(centre_pairs))
            )
        )

        prefixes = _with_component(self.fronts, labels, "doc_id", "label")
        most_central = ("max", "struct(centrality, doc_id, label)")
        disconnected = with_group_totals(
            prefixes, ["shingle"], "tree", lead=most_central
        ).where("label <> lead.label")
        remaining_pairs = spill_and_clean_shuffle(
            _find_candidate_tree_pairs(
                _aggregate_prefixes_by_tree(disconnected),
                _aggregate_prefixes_by_tree(prefixes),
            ).subtract(centre_pairs)
        )
        if not remaining_pairs.isEmpty():
            labels = _merge_components(
                labels, self._spanning_links(self._gathered(remaining_pairs))
            )

        labels = labels.withColumnRenamed("node", "class_id")
        return salted_join(
            self.classes, labels, ["class_id"], "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, class_id) AS component_id",
            "class_id",
        )

    def _spanning_links(self, tree_groups: DataFrame) -> DataFrame:
        return self._traverse(tree_groups, _emit_links_to_min_id, "a long, b long")

    def _alone(self) -> DataFrame:
        """Return each tree with multiple sets as a single-tree group, to be compared with itself."""
        return self.trees.where("size(sets) > 1").selectExpr(
            "tree AS host", f"{SINGLETON}L AS lot", "sets"
        )

    def _gathered(self, pairs: DataFrame) -> DataFrame:
        """Group the trees in ``pairs``: one host tree ``a`` followed by a bucket of its candidates ``b``.

        A tree's id is its smallest ``doc_id``, so the host tends to be the larger, and is shuffled less often.
        """
        bucket_counts = pairs.groupBy("a").agg(
            *aliased_columns(lots=f"ceil(count(*) / {GUESTS_PER_HOST})")
        )
        assignments = salted_join(pairs, bucket_counts, ["a"], "b").selectExpr(
            "a AS host", "pmod(hash(b), lots) AS lot", "explode(array(a, b)) AS tree"
        )
        assigned_trees = salted_join(
            spill(assignments.distinct()), self.trees, ["tree"], "host, lot"
        )
        sorted_trees = assigned_trees.repartition("host", "lot").sortWithinPartitions(
            "host", "lot", "tree"
        )
        return sorted_trees.select("host", "lot", "sets")

    def _traverse(
        self, tree_groups: DataFrame, emit_links: LinkEmitter, schema: str
    ) -> DataFrame:
        """Search each host tree against each of its candidates, or against itself if it has none."""
        percent = self.percent

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_rows = [], 0
            for trees in _iter_tree_pairs(batches):
                sets = pa.concat_arrays(trees)
                tokens = RaggedArray.of_lists(sets.field("shared"))
                sizes = sets.field("size").to_numpy()
                traversal = SimilaritySearch(tokens, sizes, [*map(len, trees)], percent)
                for columns in emit_links(traversal, sets.field("doc_id").to_numpy()):
                    buffer.append(pa.record_batch(columns))
                    buffered_rows += len(buffer[-1])
                    if buffered_rows >= OUTPUT_ROWS:
                        yield pa.concat_batches(buffer)
                        buffer, buffered_rows = [], 0
            if buffer:
                yield pa.concat_batches(buffer)

        return spill_and_clean_shuffle(tree_groups.mapInArrow(search_partition, schema))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns."""
    components = JaccardJoin.of(documents, width, percent).components()
    return select_documents_by_id(documents, components.where("doc_id = component_id"))


def _assign_trees(sets: DataFrame, percent: int) -> DataFrame:
    """Group sets into trees by the minimum hash of their frequent shingles, splitting oversized groups."""
    suffix_length = f"int(({percent} * size + 99) div 100)"
    keyed_sets = sets.selectExpr(
        "*", f"array_min(slice(shared, -{suffix_length}, {suffix_length})) AS home"
    )
    num_trees = f"ceil(sum(greatest(size(shared), {SET_LOAD})) / {TREE_LOAD})"
    oversized_groups = spill(
        keyed_sets.groupBy("home")
        .agg(*aliased_columns(needed=num_trees))
        .where("needed > 1")
    )
    trees = salted_join(keyed_sets, oversized_groups, ["home"], "doc_id", "left")
    trees = trees.groupBy("home", expr("pmod(hash(doc_id), needed)"))
    trees = trees.agg(
        *aliased_columns(
            tree="min(doc_id)", sets="collect_list(struct(doc_id, size, shared))"
        )
    )
    return trees.select("tree", "sets")


def _prefix_shingles(trees: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it shares with a matching set.

    The number of shingles left from that position limits the overlap, so a match can have at most
    ``max_partner`` shingles. ``centre`` is the tree of the set with the smallest fraction before the shingle.
    """
    prefix_length = f"size(shared) - int(({percent} * size + 99) div 100) + 1"
    sets = trees.selectExpr("tree", "inline(sets)")
    sets = sets.selectExpr(
        "*", "size(shared) AS held", f"slice(shared, 1, {prefix_length}) AS front"
    )
    prefixes = sets.selectExpr(
        "tree", "doc_id", "size", "held", "posexplode(front) AS (place, shingle)"
    )
    prefixes = prefixes.selectExpr(
        "shingle",
        "tree",
        "doc_id",
        "size",
        f"(held - place) * {100 + percent}L div {percent} - size AS max_partner",
        "(held - place) / size AS centrality",
    )
    aggregations = {
        "first": ("min", "tree"),
        "last": ("max", "tree"),
        "lead": ("max", "struct(centrality, tree)"),
    }
    cross_tree_prefixes = with_group_totals(
        prefixes, ["shingle"], "tree", **aggregations
    ).where("first <> last")
    return cross_tree_prefixes.selectExpr(*prefixes.columns, "lead.tree AS centre")


def _aggregate_prefixes_by_tree(prefixes: DataFrame) -> DataFrame:
    """Return one row per shingle and tree; ``label`` is null unless all sets in the group share it."""
    label_expr = "if(min(label) = max(label), min(label), NULL)"
    return prefixes.groupBy("shingle", "tree").agg(
        *aliased_columns(
            smallest="min(size)", max_partner="max(max_partner)", label=label_expr
        )
    )


def _find_candidate_tree_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the pairs of trees that share a prefix shingle and could yield a new link."""
    candidates = left.selectExpr("shingle", "struct(*) AS a").join(
        right.selectExpr("shingle", "struct(*) AS b"), "shingle"
    )
    candidates = candidates.where(
        "a.tree <> b.tree AND coalesce(a.label <> b.label, true)"
    )
    candidates = candidates.where(
        "a.smallest <= b.max_partner AND b.smallest <= a.max_partner"
    )
    return _deduplicate_pairs(candidates.selectExpr("a.tree AS a", "b.tree AS b"))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _with_component(
    rows: DataFrame, labels: DataFrame, node: str, name: str
) -> DataFrame:
    """Set column ``name`` to the component id of column ``node``, defaulting to the node's own id."""
    joined = rows.join(
        labels.toDF("_node", "_component"), expr(f"{node} = _node"), "left"
    )
    return joined.withColumn(name, coalesce("_component", node)).drop(
        "_node", "_component"
    )


def _merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Update component labels with new links, using the small contracted graph of existing components."""
    merges = connected_components(
        _with_component(_with_component(links, labels, "a", "a"), labels, "b", "b")
    )
    relabelled = salted_join(
        labels, merges.toDF("component", "merged"), ["component"], "node", "left"
    )
    return relabelled.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).unionByName(merges)


def _iter_tree_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    columns = (
        (batch["host"].to_pylist(), batch["lot"].to_pylist(), batch["sets"])
        for batch in batches
    )
    for (_, bucket), rows in groupby(
        chain.from_iterable(starmap(zip, columns)), itemgetter(0, 1)
    ):
        trees = (sets.values for _, _, sets in rows)
        host = next(trees)
        yield from (
            [[host]]
            if bucket == SINGLETON
            else ([host, candidate] for candidate in trees)
        )


def _emit_all_links(
    traversal: SimilaritySearch, ids: np.ndarray
) -> Iterator[dict[str, np.ndarray]]:
    for a, b, overlap in traversal.links():
        yield {
            "a": np.minimum(ids[a], ids[b]),
            "b": np.maximum(ids[a], ids[b]),
            "intersection": overlap,
        }


def _emit_links_to_min_id(
    traversal: SimilaritySearch, ids: np.ndarray
) -> Iterator[dict[str, np.ndarray]]:
    labels = traversal.components()
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    needs_link = min_ids[labels] != ids
    yield {"a": min_ids[labels][needs_link], "b": ids[needs_link]}
