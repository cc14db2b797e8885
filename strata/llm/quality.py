"""Quality classifier: an additive model with pairwise interactions.

The score of a text is a sum of table entries: one table per feature and one
per chosen pair of features, indexed by the feature's bin.  The tables are
learnt by boosting shallow trees in turn, one feature after another, on the
log-odds of the label, so every table stays readable on its own.  Scoring is a
few array look-ups and additions per text.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_words", "mean_word", "upper_share", "digit_share", "symbol_share", "bang_share", "bar_share",
    "stop_share", "comma_share", "lines_per_word", "distinct_words", "adjacent_repeats",
    "repeated_lines", "top_word_share", "space_share", "compactness",
]
MAX_BINS = 32
SYMBOLS = np.frombuffer(b"#*$%&<>{}[]=@^~_\\/+", np.uint8)


def text_features(text: str | None) -> list[float]:
    """Statistics of one whole text; an empty or null text has all of them 0."""
    if not text:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = len(data)
    words = data.split()
    n = len(words) or 1
    lines = [x for x in data.split(b"\n") if x]
    seen = Counter(words)
    letters = counts[0x41:0x5B].sum() + counts[0x61:0x7B].sum() or 1
    windows = {a + b" " + b for a, b in itertools.pairwise(words)}
    return [
        float(np.log1p(len(words))), size / n, counts[0x41:0x5B].sum() / letters,
        counts[0x30:0x3A].sum() / size, counts[SYMBOLS].sum() / size, counts[0x21] / n, counts[0x7C] / n,
        counts[0x2E] / n, counts[0x2C] / n, len(lines) / n, len(seen) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / (len(lines) or 1), max(seen.values(), default=0) / n,
        (counts[0x20] + counts[9] + counts[10]) / size, len(windows) / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature and a table per pair of features."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        binned = self.bins(values)
        total = np.full(len(values), self.base)
        for k, table in enumerate(self.single):
            total += table[binned[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[binned[:, a], binned[:, b]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Values per bin of a shallow tree over ordered bins, split greedily where the gain is largest."""
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    cuts = [0, len(gradient)]

    def gain(low: int, high: int) -> tuple[float, int]:
        at = np.arange(low + 1, high)
        if not len(at):
            return 0.0, low
        part = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + ridge)
        gains = part(low, at) + part(at, high) - part(low, high)
        best = int(gains.argmax())
        return float(gains[best]), int(at[best])

    while len(cuts) <= leaves:
        best, at = max(gain(a, b) for a, b in itertools.pairwise(cuts))
        if best <= 1e-9:
            break
        cuts = sorted([*cuts, at])
    out = np.zeros(len(gradient))
    for a, b in itertools.pairwise(cuts):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + ridge)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Table of a tree with one cut of each feature, and the gain of its four leaves."""
    corner = lambda x: np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    g, h = corner(gradient), corner(weight)
    rows, columns = gradient.shape
    best, table = -1.0, np.zeros_like(gradient)
    quads = lambda s: (s[1:-1, 1:-1], s[1:-1, -1:] - s[1:-1, 1:-1], s[-1:, 1:-1] - s[1:-1, 1:-1],
                       s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + s[1:-1, 1:-1])
    if rows < 2 or columns < 2:
        return table, 0.0
    sums, sizes = quads(g), quads(h)
    gains = sum(a**2 / (b + ridge) for a, b in zip(sums, sizes)) - g[-1, -1] ** 2 / (h[-1, -1] + ridge)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    best = float(gains[i, j])
    value = [a[i, j] / (b[i, j] + ridge) for a, b in zip(sums, sizes)]
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = value
    return table, best


def fit_additive(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15,
                 n_pairs: int = 6, leaves: int = 3, ridge: float = 4.0) -> AdditiveModel:
    """Boost the tables in cycles, then the pairs that explain most of what is left.

    With one label only, or no rows, the tables stay 0 and every text gets the
    label's smoothed share.
    """
    edges = [np.unique(np.quantile(values[:, k], np.linspace(0, 1, MAX_BINS + 1)[1:-1])) if len(values)
             else np.zeros(0) for k in range(len(FEATURES))]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(set(labels.tolist())) < 2:
        return model
    binned = model.bins(values)
    total = np.full(len(labels), model.base)
    for _ in range(rounds):
        for k, table in enumerate(model.single):
            p = 1 / (1 + np.exp(-total))
            step = rate * _tree(np.bincount(binned[:, k], labels - p, len(table)),
                                np.bincount(binned[:, k], p * (1 - p), len(table)), leaves, ridge)
            table += step
            total += step[binned[:, k]]

    def pair_step(a: int, b: int) -> tuple[np.ndarray, float]:
        p = 1 / (1 + np.exp(-total))
        shape = len(model.single[a]), len(model.single[b])
        cell = binned[:, a] * shape[1] + binned[:, b]
        sums = [np.bincount(cell, w, shape[0] * shape[1]).reshape(shape) for w in (labels - p, p * (1 - p))]
        return _pair_tree(*sums, ridge)

    gains = {pair: pair_step(*pair)[1] for pair in itertools.combinations(range(len(FEATURES)), 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:n_pairs]
    model.pairs = {(a, b): np.zeros((len(model.single[a]), len(model.single[b]))) for a, b in chosen}
    for _ in range(rounds // 3):
        for a, b in chosen:
            step = rate * pair_step(a, b)[0]
            model.pairs[a, b] += step
            total += step[binned[:, a], binned[:, b]]
    return model


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn ``labels.quality`` from the texts of ``docs`` with the same ``doc_id``.

    At most about ``max_rows`` labelled documents are used, picked by a hash of
    their id; only their features reach the driver.  Rows without id, label or
    text are ignored, and an id with several labels takes the smallest.
    """
    marked = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").cast("double").alias("label")))
    known = docs.select("doc_id", "text").where("text IS NOT NULL")
    total = max(1, marked.count())
    grain = 1 << 20
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(grain)) < int(min(1.0, max_rows / total) * grain))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([text_features(t) for t in batch["text"]], columns=FEATURES, dtype=float)
            yield out.assign(label=batch["label"].to_numpy(), doc_id=batch["doc_id"].to_numpy())

    schema = ", ".join(f"{name} double" for name in [*FEATURES, "label"]) + ", doc_id long"
    rows = known.join(picked, "doc_id").select("doc_id", "text", "label").mapInPandas(measure, schema)
    found = rows.toArrow().to_pandas().sort_values(["doc_id", *FEATURES])
    return fit_additive(found[FEATURES].to_numpy(float), found["label"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1, also for null and empty texts.

    A column already called ``quality_score`` is replaced; all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            values = np.array([text_features(t) for t in part]).reshape(len(part), len(FEATURES))
            yield pd.Series(shared.value.score(values))

    return docs.withColumn("quality_score", predict("text"))
