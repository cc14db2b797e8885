"""Small helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalar(df: DataFrame, expr) -> object:
    """One aggregate value brought to the driver (a default parameter, never data)."""
    return df.agg(expr.alias("v")).first()["v"]


def max_of(df: DataFrame, column: str):
    return scalar(df, F.max(column))


def min_of(df: DataFrame, column: str):
    return scalar(df, F.min(column))
