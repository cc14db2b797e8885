"""Writes that keep tables: derived-column partitions, keyed upserts, JDBC batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.layout import gathered


def write_partitioned(df: DataFrame, path: str, column: str, by: Column,
                      mode: str = "errorifexists") -> None:
    """Write partitioned by a derived column (e.g. the year of a date, or a date as
    text).  With ``mode="overwrite"`` only the partitions present in ``df`` are
    replaced; by default an existing table is left alone and the write fails."""
    (gathered(df.withColumn(column, by), column).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def upsert(target: DataFrame, updates: DataFrame, keys: list[str],
           update_cols: list[str]) -> DataFrame:
    """Insert new keys and replace ``update_cols`` of existing ones, keeping the rest.

    One full outer join on the keys (NULL-safe); the result is the next
    version of the table, to be written in place of the old one.
    """
    t, u = target.withColumn("_old", F.lit(True)).alias("t"), updates.withColumn("_upd", F.lit(True)).alias("u")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}").eqNullSafe(F.col(f"u.{k}"))
        cond = c if cond is None else cond & c
    joined = t.join(u, cond, "full")
    hit = F.col("u._upd").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in update_cols:
            cols.append(F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            src = F.col(f"u.{c}") if c in updates.columns else F.lit(None)
            cols.append(F.when(F.col("t._old").isNotNull() | ~hit, F.col(f"t.{c}"))
                        .otherwise(src).alias(c))
    return joined.select(*cols)


def jdbc_batch_writer(url: str, table: str, properties: dict):
    """``foreachBatch`` function appending each micro-batch to an existing JDBC table.

    Rows carry their ``batch_id``.  When a batch is replayed after a restart,
    only the rows that the table lacks are written, so a batch that failed
    halfway is completed and none is repeated.  Connection properties are
    passed to the driver only, never logged.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        stored = df.sparkSession.read.jdbc(
            url, f"(SELECT * FROM {table} WHERE batch_id = {int(batch_id)}) AS stored", properties=properties)
        unwritten(df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), stored) \
            .write.jdbc(url, table, mode="append", properties=properties)
    return write


def unwritten(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``batch`` that ``stored`` lacks; repeated rows count as often as they occur."""
    return batch.exceptAll(stored.select(*[F.col(f.name).cast(f.dataType) for f in batch.schema.fields]))
