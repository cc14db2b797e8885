"""Partitioned Parquet tables kept by the jobs in the shared folder.

A daily job reads yesterday's partition and writes today's; a yearly job
does the same per season.  Writes use dynamic partition overwrite on a path,
so writing partition D replaces D only and a rerun or a resumed run never
duplicates rows or touches other partitions.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_id, shared_dir


TABLES_CONF = "spark.strata.tables"

# Tables written by this process in the current application, which later
# steps of the same run may reuse instead of rebuilding, and the version of the
# input that each was built from.
_BUILT: dict[tuple[str, str], tuple] = {}


def input_version(*tables: DataFrame) -> tuple:
    """Changes whenever a file of one of the raw ``tables`` is added, removed or written anew.

    Only the files' names, sizes and times are looked at, not their columns.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return tuple(tuple(table.select(file.alias("file")).distinct()
                       .agg(F.count("*"), F.sum(F.col("file").cast("decimal(20,0)"))).first()) for table in tables)


class TableStore:
    """Tables under one root folder, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "TableStore":
        """The store of tables derived from one input folder.

        With ``spark.strata.tables`` set (a shared folder kept between runs),
        tables persist across applications, so each daily or yearly run
        continues from the partitions the previous run wrote.  Without it the
        tables are private to this application, under ``spark.checkpoint.dir``.
        """
        place = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
        digest = hashlib.sha1(place.encode()).hexdigest()[:12]
        kept = spark.conf.get(TABLES_CONF, None)
        if kept:
            return cls(spark, f"{kept.rstrip('/')}/{digest}")
        return cls(spark, f"{shared_dir(spark)}/strata-tables/{run_id(spark)}/{digest}")

    def built_here(self, name: str, version: tuple) -> bool:
        """Whether this application already wrote ``name`` from this version of the input."""
        return _BUILT.get((run_id(self.spark), self.path(name))) == version

    def mark_built(self, name: str, version: tuple) -> None:
        _BUILT[run_id(self.spark), self.path(name)] = version

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: str | None = None,
              mode: str = "overwrite", cluster_by: list[str] | None = None) -> None:
        """Overwrite the partitions present in ``df`` (or the whole table if
        unpartitioned); with ``mode="append"`` add the rows instead.

        ``cluster_by`` range-partitions the rows on (partition column, keys)
        before writing.  Use it for outputs that an ``explode`` has multiplied:
        adaptive execution sizes tasks by the data entering the last shuffle,
        so without it the multiplied rows stay in few tasks; with it each task
        writes a balanced, contiguous slice and each partition gets few files.
        """
        if cluster_by:
            lead = [partition_by] if partition_by else []
            df = df.repartitionByRange(*lead, *cluster_by)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
        writer.parquet(self.path(name))

    def read(self, name: str) -> DataFrame | None:
        """The whole table, or None if it was never written."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def read_partition(self, name: str, column: str, value, columns: list[str] | None = None
                       ) -> DataFrame | None:
        """Rows of one partition, or None if it was never written.

        The partition folder is read directly (with the table folder as base
        path, so the partition column is kept): finding it is a file listing,
        not a Spark job.
        """
        folder = f"{self.path(name)}/{column}={value}"
        try:
            part = (self.spark.read.option("basePath", self.path(name)).parquet(folder)
                    .withColumn(column, F.lit(value)))
        except AnalysisException:
            return None
        return part.select(*(columns or part.columns))

    def write_and_read(self, df: DataFrame, name: str, column: str, value,
                       columns: list[str]) -> DataFrame:
        """Replace one partition and return it as stored.

        The partition's folder itself is overwritten, so that a rerun without
        rows leaves an empty partition and not the rows of the run before.
        """
        df.drop(column).write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")
        return self.read_partition(name, column, value, columns) or _empty_like(df, columns)


def _empty_like(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).limit(0)


def partition_filter(column: str, value) -> Column:
    return F.col(column) == F.lit(value)
