"""Read the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table (``<base_dir>/<name>.parquet``), typed by its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_as_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table with the types its files have, to be checked against the declared ones."""
    return spark.read.parquet(table_path(base_dir, name))
