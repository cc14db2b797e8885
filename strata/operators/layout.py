"""Table layout: partitioned, bucketed and clustered writes, and file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int,
                   partition_by: str | None = None, sort_by: list[str] | None = None,
                   mode: str = "errorifexists") -> None:
    """Save ``df`` as an external table hash-bucketed on ``key`` (and optionally
    partitioned), so later joins on ``key`` between tables with the same bucket
    count read co-located files and need no shuffle.

    Rows are first hash-partitioned on the key into a multiple of
    ``buckets`` tasks (at least the session's shuffle width).  Spark hashes
    the same way for both, so every task holds rows of exactly one bucket:
    the write runs with full parallelism and each bucket gets one file per
    task that feeds it instead of one per writing task.  An existing table is
    only replaced when ``mode`` says so.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = buckets * max(1, width // buckets)
    writer = (df.repartition(tasks, key).write.mode(mode)
              .bucketBy(buckets, key).sortBy(*(sort_by or [key])).option("path", path))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(table)


def gathered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with equal values of ``column`` in one task, or in several if they are many.

    Written partitioned by ``column``, each value then gets few files of a good
    size instead of one from every task.  Adaptive execution splits large
    values and joins small ones by their measured size.
    """
    return df.hint("rebalance", column)


def write_sorted(df: DataFrame, path: str, partition_by: str | None,
                 sort_by: list[str], mode: str = "errorifexists") -> None:
    """Write (partitioned by ``partition_by`` if given) with rows clustered by
    ``sort_by`` inside each task, so runs of equal values compress well.

    There is no global sort: each task sorts its own rows.  Rows are shuffled
    only to gather those of one partition.
    An existing table at ``path`` is only replaced when ``mode`` says so.
    """
    lead = [partition_by] if partition_by else []
    if partition_by:
        df = gathered(df, partition_by)
    ordered = df.sortWithinPartitions(*lead, *sort_by) if lead or sort_by else df
    writer = ordered.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def file_stats(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Files and bytes of a stored Parquet table, listed without opening the files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select(F.col("length").alias("s")))
    return files.agg(F.lit(table).alias("table_name"),
                     F.count(F.lit(1)).alias("num_files"),
                     F.sum("s").cast("bigint").alias("total_bytes"))
