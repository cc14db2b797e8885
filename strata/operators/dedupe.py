"""Keep one row per key, chosen by an explicit order (never by input order)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_row(columns: list[str]) -> Column:
    """A struct that orders rows by ``columns`` descending with NULL lowest.

    Each column contributes (is-not-null, value), so ``max`` of the struct picks
    the row with the largest first column, NULL counted below every value, then
    the largest second column, and so on.
    """
    fields = []
    for i, name in enumerate(columns):
        fields.append(F.col(name).isNotNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    return F.struct(*fields)


def dedupe(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order_by`` (NULL lowest), ties
    broken by the remaining columns in table order, so the pick is deterministic.

    Exact repeats collapse.  Keys compare NULL-safely (NULL is its own key).
    Implemented as ``max`` of a struct inside ``groupBy``, so Spark combines
    map-side before the shuffle and a hot key never gathers its rows in one
    task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = order_by + rest
    best = df.groupBy(*keys).agg(F.max(greatest_row(ranked)).alias("_best"))
    picked = {name: F.col(f"_best.v{i}").alias(name) for i, name in enumerate(ranked)}
    return best.select(*[F.col(c) if c in keys else picked[c] for c in df.columns])


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "num_rows") -> DataFrame:
    """Key values held by more than one row or with a NULL part, with their row count."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where((F.col(count_name) > 1) | any_null)
