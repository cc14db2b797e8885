"""From raw documents to packed training sequences, one stage after another.

Each stage takes what the one before it kept and returns the columns of
``documents``; the last returns the pieces of the packed sequences.  Between
stages the documents are written as Parquet and read again, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, language, near_duplicates, packing, personal_data, quality
from strata.llm.components import if_small, kept
from strata.llm.text import held_out
from strata.session import shared_dir
from strata.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told and set ``lang`` to the one found in the text."""
    model = language.fit(docs.where(~held_out()))
    found = language.identify(docs, model).where(F.col("language.lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("language.lang_pred")).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Drop documents that the quality classifier scores below ``threshold``."""
    model = quality.fit(docs.where(~held_out()), read_table(spark, sf_dir, "labels"))
    return quality.score(docs, model).where(F.col("quality_score") >= threshold).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    groups = near_duplicates.near_duplicate_groups(docs)
    dropped = kept(groups.where("component_id <> doc_id").select("doc_id").distinct())
    repeated = kept(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    first = docs.join(if_small(dropped), "doc_id", "left_anti")
    once = first.join(if_small(repeated), "doc_id", "left_anti")
    again = first.join(if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, a row per piece."""
    return packing.pack(docs, bpe.vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces.

    The stages' results stay in a new folder under the shared checkpoint folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
