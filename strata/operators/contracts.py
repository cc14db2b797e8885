"""Data contracts: rows that break declared types, required fields, keys or ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import shared_dir


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every declared column with ``try_cast`` and flag rows that do not fit.

    A value that is present but cannot take its declared type makes the row
    bad; such rows are set apart rather than passed on with NULLs in place of
    the value.  ``_type_errors`` lists these values as ``column=value``.  A
    column that ``df`` lacks is NULL.
    """
    casts, errors = [], []
    for field in schema.fields:
        src = F.col(field.name) if field.name in df.columns else F.lit(None)
        cast = src.try_cast(field.dataType)
        casts.append(cast.alias(field.name))
        errors.append(F.when(src.isNotNull() & cast.isNull(),
                             F.concat(F.lit(f"{field.name}="), src.cast("string"))))
    return df.select(*casts, F.array_compact(F.array(*errors)).alias("_type_errors"))


def rule_flags(df: DataFrame, not_null: list[str], unique: list[str],
               ranges: dict[str, tuple], enums: dict[str, list] | None = None
               ) -> tuple[DataFrame, list[tuple[str, str, Column]]]:
    """Attach a boolean per rule; returns the frame and (rule, column, flag) triples.

    The unique rule counts each key with a ``groupBy`` (combined map-side) and
    joins the repeated ones back.  They are stored first: adaptive execution
    splits a hot key only where no aggregate stands between shuffle and join.
    ``enums`` maps a column to its allowed values.  NULL values break
    only the not-null rule.
    """
    rules: list[tuple[str, str, Column]] = []
    for c in not_null:
        rules.append(("not_null", c, F.col(c).isNull()))
    out = df
    if unique:
        keyed = F.lit(True)
        for k in unique:
            keyed = keyed & F.col(k).isNotNull()
        counts = (df.where(keyed).groupBy(*unique)
                  .agg(F.count(F.lit(1)).alias("_key_rows")).where("_key_rows > 1"))
        shared_dir(df.sparkSession)
        out = df.join(counts.checkpoint(), unique, "left")
        rules.append(("unique", "+".join(unique), F.col("_key_rows").isNotNull()))
    for c, (lo, hi) in ranges.items():
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < lo)
        if hi is not None:
            bad = bad | (F.col(c) > hi)
        rules.append(("range", c, F.coalesce(bad, F.lit(False))))
    for c, allowed in (enums or {}).items():
        rules.append(("enum", c, F.coalesce(~F.col(c).isin(list(allowed)), F.lit(False))))
    return out, rules


def check_contract(df: DataFrame, not_null: list[str], unique: list[str],
                   ranges: dict[str, tuple], enums: dict[str, list] | None = None
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split rows by a contract.

    Returns (counts, quarantine, clean): one row per (rule, column) with
    ``bad_rows`` (zeros included, from one aggregate and ``stack``), the
    breaking rows with the list of rules they break, and the passing rows.
    """
    flagged, rules = rule_flags(df, not_null, unique, ranges, enums)
    broken = F.array_compact(F.array(*[
        F.when(flag, F.lit(f"{rule}:{col}")) for rule, col, flag in rules]))
    marked = flagged.withColumn("_broken", broken)
    base_cols = df.columns
    quarantine = marked.where(F.size("_broken") > 0).select(
        *base_cols, F.col("_broken").alias("broken_rules"))
    clean = marked.where(F.size("_broken") == 0).select(*base_cols)
    sums = flagged.agg(*[F.sum(flag.cast("long")).alias(f"c{i}")
                         for i, (_, _, flag) in enumerate(rules)])
    stack = ", ".join(f"'{r}', '{c}', coalesce(c{i}, 0L)" for i, (r, c, _) in enumerate(rules))
    counts = sums.selectExpr(f"stack({len(rules)}, {stack}) as (rule, column, bad_rows)")
    return counts, quarantine, clean


def array_length_profile(df: DataFrame, group: list[str], array_col: str) -> DataFrame:
    """Rows per array length within each group, to show that day positions line up."""
    return (df.groupBy(*group, F.size(array_col).cast("int").alias("array_length"))
            .agg(F.count(F.lit(1)).alias("num_rows")))
