"""Quality rules: fixed limits and robust outliers among text statistics.

Each text becomes a vector of transformed shares.  For every language and
source, a minimum-covariance-determinant estimate describes the bulk of the
vectors: the half or more of the rows nearest to the centre give the next mean
and covariance, again and again.  This starts once from medians and once from
all rows; the result with the smaller determinant counts.  Texts far from the
centre by Mahalanobis distance are rejected.  All steps are sums and
quantiles per group, so a large group is spread over tasks.

A small group says little about its own spread.  So each group's moments are
averaged with those of its language, and these with those of all texts, as if
so many more rows came from there.  A group's own share grows smoothly with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import if_small, kept
from strata.llm.text import MIX_A, mix, word_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = ["word_length", "upper_case", "symbols", "marks", "repeated_words", "repeated_lines", "doubled_words"]
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
MARKS = np.frombuffer(b"!?;:=/_~^@", np.uint8)
WINDOW = 5
# Shares are taken as if so many ordinary words came on top, so short texts don't stand out by chance.
PRIOR_WORDS = 30.0
USUAL_LENGTH = 5.5
# Smallest spread of a statistic: a group without any symbol still allows for a few.
FLOOR = 0.35
MEDIAN_DISTANCE = 6.346    # median of chi-squared with 7 degrees of freedom
# Rows that the wider group adds to each group.
PRIOR_ROWS = 100.0


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Number of words in windows that occur more than once in the text."""
    size = len(words) - window + 1
    if size < 2:
        return 0
    value = np.zeros(size, np.uint64)
    for k in range(window):
        value = mix(value * MIX_A + words[k : k + size])
    _, which, counts = np.unique(value, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: str | None) -> tuple:
    """The counts and the transformed statistics of one whole text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    found = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = word_hashes(text, fold_case=False)
    n_words, repeats = len(words), repeated_words(words)
    chars = len(text) - int(found[0x20] + found[9:14].sum())
    symbols = int(found[SYMBOLS].sum())
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    doubled = len(lines) - len(set(lines))
    share = lambda count, size, usual: float(np.log1p(count / (size + PRIOR_WORDS) / usual))
    letters = found[0x41:0x5B].sum() + found[0x61:0x7B].sum()
    length = 4 * float(np.log((chars + PRIOR_WORDS * USUAL_LENGTH) / (n_words + PRIOR_WORDS) / USUAL_LENGTH))
    return (n_words, chars, symbols, doubled, repeats,
            [length, share(found[0x41:0x5B].sum(), letters / 5, 0.3), share(symbols, n_words, 0.05),
             share(found[MARKS].sum(), n_words, 0.1), share(repeats, n_words, 0.1), share(doubled, n_words, 0.02),
             share(np.count_nonzero(words[1:] == words[:-1]), n_words, 0.05)])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the counts of each text and its vector ``x``."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", x array<double>")
    def measured(parts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in parts], columns=[*COUNTS, "x"])

    return docs.select("doc_id", "lang", "source", measured("text").alias("m")).select("doc_id", "lang", "source", "m.*")


def blended(groups: DataFrame, size: int) -> DataFrame:
    """``groups`` with the averages ``m`` drawn towards those of the language and of all texts.

    ``groups`` has ``language``, ``group``, the number of rows ``n`` and the
    array ``m`` of ``size`` averages over them.
    """
    average = F.array(*[F.sum(F.col("n") * F.col("m")[i]) / F.sum("n") for i in range(size)])
    drawn = lambda own, n, wide: F.zip_with(own, wide, lambda a, b: (a * F.col(n) + b * PRIOR_ROWS) / (F.col(n) + PRIOR_ROWS))
    groups = kept(groups)
    every = F.array(*[F.lit(v) for v in groups.agg(average.alias("m")).first()["m"]])
    wider = (groups.groupBy("language").agg(F.sum("n").alias("wide_n"), average.alias("wide"))
             .withColumn("wide", drawn("wide", "wide_n", every)))
    return groups.join(if_small(kept(wider)), "language").withColumn("m", drawn("m", "n", F.col("wide"))).drop("wide", "wide_n")


def robust_distances(rows: DataFrame, steps: int = 3, core: float = 0.6) -> DataFrame:
    """``rows`` with ``distance``: squared robust distance of ``x`` from the centre of its language and source.

    Null languages and sources form groups of their own.
    """
    d = len(STATISTICS)
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    grouped = kept(rows.withColumn("language", name("lang"))
                   .withColumn("group", F.concat_ws("\n", "language", name("source"))))
    if grouped.isEmpty():
        return grouped.drop("language", "group").withColumn("distance", F.lit(0.0))

    @F.pandas_udf("double")
    def distance(x: pd.Series, mean: pd.Series, inverse: pd.Series) -> pd.Series:
        away = np.stack(x) - np.stack(mean)
        return pd.Series(np.einsum("ni,nij,nj->n", away, np.stack(inverse).reshape(-1, d, d), away))

    @F.pandas_udf("mean array<double>, inverse array<double>, volume double")
    def shape(moments: pd.Series) -> pd.DataFrame:
        out = []
        for m in moments:
            covariance = np.reshape(m[d:], (d, d)) - np.outer(m[:d], m[:d]) + FLOOR**2 * np.eye(d)
            out.append((m[:d], np.linalg.inv(covariance).ravel(), np.linalg.slogdet(covariance)[1]))
        return pd.DataFrame(out, columns=["mean", "inverse", "volume"])

    x = [F.col("x")[i] for i in range(d)]
    key = ["language", "group"]

    def fitted(inner: DataFrame) -> DataFrame:
        moments = inner.groupBy(*key).agg(F.count("*").alias("n"), F.array(
            *[F.avg(v) for v in x], *[F.avg(v * w) for v in x for w in x]).alias("m"))
        return kept(blended(moments, d + d * d).select("group", shape("m").alias("s")).select("group", "s.*"))

    def placed(model: DataFrame) -> DataFrame:
        return grouped.join(if_small(model), "group").withColumn("distance", distance("x", "mean", "inverse"))

    medians = grouped.groupBy("group").agg(F.array(*[F.percentile_approx(v, 0.5, 1000) for v in x]).alias("mean"))
    around = F.array(*[F.lit(float(i == j)) for i in range(d) for j in range(d)])
    found = None
    for model in (kept(medians.withColumn("inverse", around)), fitted(grouped)):
        for _ in range(steps):
            near = placed(model)
            limits = kept(near.groupBy("group").agg(F.percentile_approx("distance", core, 1000).alias("limit")))
            model = fitted(near.join(if_small(limits), "group").where("distance <= limit"))
        found = model if found is None else found.unionByName(model)
    best = kept(found.groupBy("group").agg(F.min_by(F.struct("mean", "inverse"), "volume").alias("s")).select("group", "s.*"))

    # The core has less spread than all rows; the median distance makes up for it.
    result = placed(best)
    scale = result.groupBy(*key).agg(F.count("*").alias("n"), F.array(
        F.greatest(F.percentile_approx("distance", 0.5, 1000) / MEDIAN_DISTANCE, F.lit(1.0))).alias("m"))
    scale = kept(blended(scale, 1).select("group", F.col("m")[0].alias("scale")))
    return (result.join(if_small(scale), "group").withColumn("distance", F.col("distance") / F.col("scale"))
            .drop("language", "group", "mean", "inverse", "scale"))


def judge(docs: DataFrame, cutoff: float = 18.475) -> DataFrame:
    """Counts of every text, ``base_failed`` and ``kept``.

    A text fails the fixed limits with fewer than ten words or if over a fifth
    of its words lie in repeated windows.  Of the others, those whose robust
    distance exceeds ``cutoff`` are rejected; by default this is the 99th
    percentile of chi-squared with 7 degrees of freedom.  A null text counts as
    empty.
    """
    rows = kept(text_statistics(docs)).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    return (robust_distances(rows)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))
            .select("doc_id", *COUNTS, "base_failed", "kept", "distance"))
