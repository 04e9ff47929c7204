"""Mix sources to target weights using hierarchical token budgets.

The budget is allocated top-down through the domain - language - source hierarchy. Siblings split their
parent's budget by weight, each capped at what it can supply within the epoch limit. A node's shortfall
is redistributed to its siblings first, and any remainder to its parent's siblings. Each leaf's documents
are then sampled epoch by epoch, in a different order each time, until its budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size

from holdfast.functions.expressions import (
    with_columns,
    case_when,
    literal,
    literals,
    lookup,
    aliased_columns,
)
from holdfast.llm.corpus import select_documents_by_id, deduplicate_by_id, words
from holdfast.llm.spread import with_exclusive_cumsum
from holdfast.operators.joins import salted_join
from holdfast.session import spill
from holdfast.settings import SEED

LEVELS = ("domain", "lang", "source")
# Placeholder for a null language or source.
UNKNOWN = "und"


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition of a data mixture.

    ``weights`` maps each of the ``LEVELS`` to weights by name, relative to siblings. Unlisted names
    default to 1, and a weight of 0 excludes a name. ``domains`` lists each domain's sources; unlisted
    sources belong to ``default_domain``. ``tokens`` is the total budget and defaults to the corpus size.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    max_epochs: float = 4.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(f"weights can be given for {', '.join(LEVELS)}")
        all_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if min(*all_weights, self.tokens or 0, self.max_epochs) < 0:
            raise ValueError("weights, tokens and epochs must not be negative")

    def domain(self) -> str:
        """Return a SQL expression for a document's domain."""
        rules = [
            (f"source IN ({literals(sources)})", domain)
            for domain, sources in self.domains.items()
            if sources
        ]
        return (
            case_when(rules, self.default_domain)
            if rules
            else literal(self.default_domain)
        )

    def weight(self, level: str) -> str:
        """Return a SQL expression for the weight of a node at ``level``."""
        level_weights = {
            name: float(weight) for name, weight in self.weights.get(level, {}).items()
        }
        return lookup(level, level_weights, 1.0) if level_weights else literal(1.0)


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's ``budget`` to a DataFrame of the ``LEVELS`` and ``tokens`` per epoch.

    Budgets are integers that sum to the configured budget or the total supply, whichever is smaller.
    """
    nodes = with_columns(
        leaves, supply=f"floor(tokens * {literal(float(config.max_epochs))})"
    )
    levels = []
    for depth in reversed(range(len(LEVELS))):
        weighted_df = with_columns(nodes, weight=config.weight(LEVELS[depth]))
        levels.insert(0, with_columns(weighted_df, supply="if(weight > 0, supply, 0)"))
        nodes = (
            levels[0]
            .groupBy(*LEVELS[:depth])
            .agg(*aliased_columns(tokens="sum(tokens)", supply="sum(supply)"))
        )
    target_tokens = "tokens" if config.tokens is None else f"{config.tokens}L"
    total_budget = nodes.selectExpr(
        f"coalesce(least({target_tokens}, supply), 0)"
    ).first()[0]

    nodes = _allocate_child_budgets(
        with_columns(levels[0], available=f"{total_budget}L"), parent=[]
    )
    for depth, children in enumerate(levels[1:], 1):
        parent = list(LEVELS[:depth])
        nodes = _allocate_child_budgets(
            children.join(nodes.selectExpr(*parent, "budget AS available"), parent),
            parent,
        )
    return nodes.select(*LEVELS, "tokens", "budget")


def _allocate_child_budgets(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Allocate ``least(supply, rate * weight)`` to each child, at the rate that exhausts ``available``.

    Uses water-filling: children saturate in order of supply per unit weight. Assuming that all preceding
    siblings are saturated gives a candidate rate at each child, and the true rate is their maximum.
    """
    partition_by = f"PARTITION BY {', '.join(parent)}" if parent else ""
    asc_window = (
        f"{partition_by} ORDER BY try_divide(supply, weight), {LEVELS[len(parent)]}"
    )
    desc_window = f"{partition_by} ORDER BY try_divide(supply, weight) DESC, {LEVELS[len(parent)]} DESC"
    remaining = f"available - (sum(supply) OVER ({asc_window}) - supply)"
    rates_df = with_columns(
        children, rate=f"try_divide({remaining}, sum(weight) OVER ({desc_window}))"
    )
    shares_df = with_columns(
        rates_df, share=f"least(supply, weight * max(rate) OVER ({partition_by}))"
    )
    # Round the running total rather than each share to keep the sum exact.
    rounded_df = with_columns(
        shares_df, through=f"bigint(round(sum(share) OVER ({asc_window})))"
    )
    return with_columns(
        rounded_df,
        budget=f"least(supply, through - lag(through, 1, 0) OVER ({asc_window}))",
    )


def select_mixture(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Sample the mixture, producing one row per selected document and epoch. Tokens are counted as words.

    Returns ``doc_id``, the ``LEVELS``, ``epoch`` (zero-based), ``n_tokens``, ``budgeted_tokens`` and
    ``leaf_budget``. Documents are not truncated, so the last one in each leaf may exceed the budget;
    ``budgeted_tokens`` counts only the tokens within the budget and sums to it exactly.

    A null language or source maps to ``und``. Null and blank texts have no tokens and are never
    selected. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other
    columns (including an existing ``domain``) are ignored, and empty input produces an empty result.
    """
    df = deduplicate_by_id(documents.select("doc_id", "text", "lang", "source")).select(
        "doc_id",
        *aliased_columns(domain=config.domain()),
        *(
            coalesce(col(name).cast("string"), lit(UNKNOWN)).alias(name)
            for name in LEVELS[1:]
        ),
        size(words(col("text"))).cast("long").alias("n_tokens"),
    )
    df = spill(df).where("n_tokens > 0")
    leaves = spill(df.groupBy(*LEVELS).agg(*aliased_columns(tokens="sum(n_tokens)")))
    budgets = allocate_leaf_budgets(leaves, config).selectExpr(
        *LEVELS,
        "budget",
        "int(budget div tokens) AS full_epochs",
        "budget % tokens AS rest",
    )
    df = spill(salted_join(df, budgets, LEVELS, "doc_id"))
    # Full epochs include every document, so ordering only matters for the final partial epoch.
    df = with_exclusive_cumsum(
        df, "before", "n_tokens", LEVELS, f"{config.seed}, full_epochs, doc_id"
    )
    epochs = "filter(sequence(0, full_epochs), epoch -> epoch < full_epochs OR before < rest)"
    return df.selectExpr("*", f"explode({epochs}) AS epoch").selectExpr(
        "doc_id",
        *LEVELS,
        "epoch",
        "n_tokens",
        "if(epoch < full_epochs, n_tokens, least(n_tokens, rest - before)) AS budgeted_tokens",
        "budget AS leaf_budget",
    )


def mix_documents(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the documents from :func:`select_mixture` with all their columns, once per selected epoch."""
    return select_documents_by_id(documents, select_mixture(documents, config))
