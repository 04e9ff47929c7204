"""SQL builders for literals, CASE expressions and score bands."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

LiteralValue = str | int | float | date | datetime | None


def literal(value: LiteralValue) -> str:
    """Render a Python value as a SQL literal. Floats become doubles; datetimes must be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escaping the brace keeps Spark from substituting ${...} variables.
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def literals(values: Iterable[LiteralValue]) -> str:
    """Render a comma-separated list of literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def case_when(
    rules: Iterable[tuple[str, LiteralValue]], default: LiteralValue = None
) -> str:
    """Build a CASE expression returning the first matching rule's value; a null condition does not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in rules
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def lookup(
    column: str,
    mapping: Mapping[LiteralValue, LiteralValue],
    default: LiteralValue = None,
) -> str:
    """Map a column's values using a small static lookup table."""
    return case_when(
        ((f"{column} = {literal(k)}", v) for k, v in mapping.items()), default
    )


def flag(condition: str) -> str:
    """Return 1 where the condition is true, otherwise 0."""
    return f"if({condition}, 1, 0)"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that expands each input row into fixed rows of named expressions."""
    structs = (
        ", ".join(f"'{name}', {sql}" for name, sql in row.items()) for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def aliased_exprs(**expressions: str) -> list[str]:
    """Return ``sql AS name`` for each keyword argument, for use in ``selectExpr``."""
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Return an aliased Column for each keyword argument, for use in ``agg`` and ``groupBy``."""
    return [expr(sql) for sql in aliased_exprs(**expressions)]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


@dataclass(frozen=True)
class Bands:
    """Labelled numeric ranges. The first matching threshold sets the label; ``rest`` is the default."""

    comparison: str
    limits: Sequence[tuple[float, LiteralValue]]
    rest: LiteralValue

    @property
    def labels(self) -> list[LiteralValue]:
        return [label for _, label in self.limits] + [self.rest]

    def label(self, column: str) -> str:
        """Return the label of the band that ``column`` falls into."""
        return self._choose(column, self.labels)

    def position(self, column: str) -> str:
        """Return the 1-based index of the band that ``column`` falls into."""
        return self._choose(column, range(1, len(self.limits) + 2))

    def holds(self, column: str, label: LiteralValue) -> str:
        """Build a predicate that checks whether ``column`` falls into the band named ``label``."""
        return f"({self.label(column)} = {literal(label)})"

    def _choose(self, column: str, values: Sequence[LiteralValue]) -> str:
        conditions = (
            f"{column} {self.comparison} {literal(threshold)}"
            for threshold, _ in self.limits
        )
        return case_when(zip(conditions, values), values[-1])
