"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (bpe, language, main_text, near_duplicates, outliers, packing,
                        personal_data, quality, secrets, token_totals)
from strata.llm.text import held_out
from strata.session import shared_dir
from strata.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out())
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs, model).select("doc_id", "held_out", "language.*")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from labelled documents not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out())
    labels = read_table(spark, data_dir, "labels")
    model = quality.fit(docs.where(~F.col("held_out")), labels)
    return (quality.score(docs, model)
            .select("doc_id", "held_out", F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= threshold).cast("int").alias("predicted")))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, vocabulary or bpe.vocabulary_path())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens, a row per piece."""
    return packing.pack(read_table(spark, data_dir, "documents"), vocabulary or bpe.vocabulary_path())


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document and whether it is kept."""
    return outliers.judge(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def corpus_token_totals(spark: SparkSession, data_dir: str, vocabularies: list[str] | None = None,
                        table: str | None = None, batch: str = "load") -> DataFrame:
    """Token totals by source, language and tokenizer after committing all documents as one batch.

    ``table`` is the kept delta table; by default a new one in the shared folder.
    """
    totals = token_totals.TokenTotals(spark, table or f"{shared_dir(spark)}/token-totals-{uuid.uuid4().hex}")
    counted = token_totals.count_tokens(read_table(spark, data_dir, "documents"), vocabularies or [bpe.vocabulary_path()])
    totals.commit(batch, token_totals.signed_changes(None, counted))
    return totals.totals()


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the matches by pattern, and all spans."""
    return personal_data.summary(personal_data.find(read_table(spark, data_dir, "documents")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the matches by pattern, and all spans."""
    return secrets.summary(secrets.find(read_table(spark, data_dir, "documents")))
