"""Language identification with naive Bayes over hashed character n-grams.

The model is a table of log probabilities: one row per hashed n-gram, one
column per language.  Its size is fixed by the number of buckets and of
languages, so it is broadcast.  A batch of texts is scored as a sparse count
matrix times that table: the rows of all n-grams are gathered and summed per
text.  Case and everything but letters is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import MIX_A, SPACE, blocks, code_points, letter_table, mix, offsets

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
WINDOW = 1 << 18


@dataclass
class LanguageModel:
    """``table`` has a row per bucket and a last row of zeros for positions without an n-gram."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray


def ngram_buckets(letters: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each position, or ``BUCKETS`` where its text ends before."""
    value = np.full(len(letters), order, np.uint64)
    for k in range(order):
        value[: len(letters) - k] = value[: len(letters) - k] * MIX_A + letters[k:]
    found = (mix(value) & np.uint64(BUCKETS - 1)).astype(np.int64)
    for k in range(1, order):
        short = ends - k
        found[short[short >= 0]] = BUCKETS
    return found


def fit(docs: DataFrame, per_language: int = 2000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``.

    Rows without text or language are ignored.  At most about
    ``per_language`` documents of each language are counted, picked by a hash
    of their text so that every run picks the same.  Without any usable row
    the model knows no language and every text is undetermined.
    """
    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS + 1, 0)))
    languages = sorted(sizes)
    grain = 1 << 20
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, int(min(1.0, per_language / sizes[lang]) * grain))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(grain)) < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = [t for t in texts if t]
                row = total[languages.index(lang)]
                for part in blocks(texts):
                    letters = letter_table()[code_points(texts[part])]
                    ends = offsets([len(t) for t in texts[part]])[1:]
                    for order in ORDERS:
                        row += np.bincount(ngram_buckets(letters, ends, order),
                                           minlength=BUCKETS + 1)[:BUCKETS]
        which, bucket = np.nonzero(total)
        yield pd.DataFrame({"which": which, "bucket": bucket, "n": total[which, bucket]})

    counted = (sample.mapInPandas(count, "which long, bucket long, n long")
               .groupBy("which", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full((BUCKETS, len(languages)), smoothing)
    counts[counted["bucket"].to_numpy(), counted["which"].to_numpy()] += counted["n"].to_numpy()
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[:BUCKETS] = np.log(counts / counts.sum(axis=0))
    prior = np.log(np.array([sizes[x] for x in languages]) / sum(sizes.values()))
    return LanguageModel(languages, prior, table)


def _sum_rows(table: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the table's rows for each text; no text is empty."""
    out = np.zeros((len(bounds) - 1, table.shape[1]))
    for low in range(0, len(rows), WINDOW):
        high = min(low + WINDOW, len(rows))
        first = np.searchsorted(bounds, low, "right") - 1
        last = np.searchsorted(bounds, high, "left")
        cuts = np.maximum(bounds[first:last], low) - low
        out[first:last] += np.add.reduceat(table[rows[low:high]], cuts, axis=0)
    return out


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    found, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return found, score
    filled = [i for i, t in enumerate(texts) if t]
    kept = [texts[i] for i in filled]
    for part in blocks(kept):
        letters = letter_table()[code_points(kept[part])]
        bounds = offsets([len(t) for t in kept[part]])
        sums = np.tile(model.prior, (len(bounds) - 1, 1))
        for order in ORDERS:
            sums += _sum_rows(model.table, ngram_buckets(letters, bounds[1:], order), bounds)
        lettered = np.logical_or.reduceat(letters != SPACE, bounds[:-1])
        best = sums.argmax(axis=1)
        likely = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        for k, i in enumerate(filled[part]):
            if lettered[k]:
                found[i], score[i] = model.languages[best[k]], likely[k]
    return found, score


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct column ``language`` (``lang_pred``, ``score``).

    A text that is null, empty or without letters is ``und`` with score 0.  A
    column already called ``language`` is replaced; all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found, score = score_texts(shared.value, [t if isinstance(t, str) else None for t in part])
            yield pd.DataFrame({"lang_pred": found, "score": score})

    # Spark would repeat a deterministic function in a filter on its result, with a second Python worker per task.
    return docs.withColumn("language", predict.asNondeterministic()("text"))
