"""Token totals by source, language and tokenizer, kept up to date from changes.

The totals are sums, so they follow from signed changes: an inserted document
adds its tokens, a deleted one takes them away, and a revised one does both.
Each batch of changes is reduced to one row per group and written as its own
partition of a delta table.  Writing a batch again replaces its partition, so a
repeated commit counts once, and the totals are the sum over all partitions.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import library_encoding

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens", "characters"]


def _counter(path: str) -> Callable[[str], Column]:

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = library_encoding(path)
        for part in parts:
            yield pd.Series([len(encoding.encode_to_numpy(t, allowed_special="all")) if t else 0 for t in part])

    return count


def count_tokens(docs: DataFrame, vocabularies: list[str]) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer``, ``tokens`` and ``characters``: a row per document and vocabulary.

    A vocabulary is named by its file; a null text has no tokens.
    """
    out = None
    for path in vocabularies:
        count = _counter(path)
        rows = docs.select("doc_id", "source", "lang", F.lit(os.path.basename(path)).alias("tokenizer"),
                           count("text").alias("tokens"),
                           F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("characters"))
        out = rows if out is None else out.unionByName(rows)
    return out


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Counted rows to take away (``sign`` -1) and to add (1).

    ``before`` has the old rows of revised and deleted documents, ``after`` the
    new rows of revised and inserted ones.
    """
    parts = [rows.withColumn("sign", F.lit(sign)) for rows, sign in ((before, -1), (after, 1)) if rows is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


class TokenTotals:
    """A delta table in a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Write the sums of one batch; the same batch again replaces them.

        A batch whose changes cancel out or that has none is written with one
        row of zeros, so that it replaces what was there.
        """
        sign = F.col("sign").cast("long")
        sums = changes.groupBy(*GROUP).agg(F.sum(sign).alias("documents"), F.sum(sign * F.col("tokens")).alias("tokens"),
                                           F.sum(sign * F.col("characters")).alias("characters"))
        blank = self.spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in GROUP],
                                           *[F.lit(0).cast("long").alias(c) for c in SUMS])
        (sums.unionByName(blank).withColumn("batch", F.lit(batch)).repartition(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path))

    def totals(self) -> DataFrame:
        """Documents, tokens and characters of every group that still has documents."""
        schema = ", ".join([*[f"{c} string" for c in GROUP], *[f"{c} long" for c in SUMS], "batch string"])
        try:
            deltas = self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            deltas = self.spark.createDataFrame([], schema)
        return (deltas.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS])
                .where("documents <> 0 OR tokens <> 0 OR characters <> 0"))
