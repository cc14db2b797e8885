"""Delimited text inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             all_strings: bool = False) -> DataFrame:
    """CSV files with a header row.

    With ``schema`` the columns are typed as declared (no inference pass);
    with ``all_strings`` every column is text; otherwise Spark infers the
    types, which reads the data twice and is meant for exploration only.
    """
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif not all_strings:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
