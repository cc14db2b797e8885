"""Spelling variants: words one edit apart, found by k-d trees over letter counts.

A word is a point with one axis per letter, its value the letter's count.  One
inserted or deleted letter moves the point by 1, a replaced one by at most 2 in
all.  So a word's near words lie close to it among the words of its own length
and of one letter less or more.

Trees serve twice.  One per length, grown on a sample of the words, cuts the
space into cells of about equally many words.  A word lives in one cell and
visits each other cell that is close enough.  Within a cell, a second tree with
tight boxes finds the close points, whose words are then compared letter by
letter.  Each cell reports a count and the best word for each visitor, never the
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import kept
from strata.llm.text import MIX_A, mix

LETTER = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AXES = 96                      # letters share an axis when their code points differ by a multiple
RADIUS = {-1: 1, 0: 2, 1: 1}   # by how many letters a near word is longer
CELL_WORDS = 20_000
SAMPLE_WORDS = 200_000
LEAF_POINTS = 16
BLOCK_QUERIES = 4096
BLOCK_PAIRS = 1 << 20


def document_words(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for each run of at least so many letters in the whole texts, A-Z taken as a-z."""
    pattern = F.lit(f"{LETTER}{{{least_length},}}")
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", pattern, F.lit(0))).alias("word"))
    other_capitals = F.col("word").rlike("[À-Þ]")
    return found.withColumn("word", F.when(other_capitals, F.translate("word", UPPER, LOWER)).otherwise(F.lower("word")))


def letters(words: np.ndarray, length: int) -> np.ndarray:
    """The code points of words of one length, a row per word."""
    return np.frombuffer(words.astype(f"U{length}").tobytes(), np.uint32).reshape(len(words), length)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each axis occurs in each row of code points."""
    counts = np.zeros((len(points), AXES), np.min_scalar_type(-points.shape[1] - 1))
    rows = np.arange(len(points))
    for column in points.T:
        counts[rows, column % AXES] += 1
    return counts


@dataclass
class Box:
    """A node of a tree: the least and greatest value per axis, and its points or its two halves."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray | None
    halves: tuple[int, ...] = ()


def grow_tree(points: np.ndarray, most: int, tight: bool) -> list[Box]:
    """A k-d tree with at most ``most`` points in a leaf, unless they are all equal.

    Tight boxes just hold their points; otherwise the leaves cover all of space.
    """
    boxes = [Box(np.zeros(points.shape[1], points.dtype),
                 np.full(points.shape[1], np.iinfo(points.dtype).max, points.dtype), np.arange(len(points)))]
    waiting = [0]
    while waiting:
        box = boxes[waiting.pop()]
        held = points[box.members]
        least, greatest = held.min(0), held.max(0)
        if tight:
            box.low, box.high = least, greatest
        if len(held) <= most or (least == greatest).all():
            continue
        axis = int(held.var(0, dtype=np.float32).argmax())
        values = held[:, axis]
        cut = min(int(np.median(values)), int(greatest[axis]) - 1)
        for chosen in (values <= cut, values > cut):
            boxes.append(Box(box.low.copy(), box.high.copy(), box.members[chosen]))
        boxes[-2].high[axis], boxes[-1].low[axis] = cut, cut + 1
        box.members, box.halves = None, (len(boxes) - 2, len(boxes) - 1)
        waiting += box.halves
    return boxes


def leaves_near(tree: list[Box], queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each leaf with the queries within ``radius`` of its box, and their distances to it."""
    waiting = [(0, np.arange(len(queries)))]
    while waiting:
        number, chosen = waiting.pop()
        box, at = tree[number], queries[chosen]
        away = np.maximum(np.maximum(box.low - at, at - box.high), 0).sum(1, dtype=np.int32)
        close = away <= radius
        chosen = chosen[close]
        if not len(chosen):
            continue
        if box.halves:
            waiting += [(half, chosen) for half in box.halves]
        else:
            yield number, chosen, away[close]


def close_points(tree: list[Box], points: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, point) at most ``radius`` apart."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for number, chosen, _ in leaves_near(tree, queries, radius):
        members = tree[number].members
        apart = np.abs(queries[chosen][:, None, :] - points[members][None]).sum(2, dtype=np.int32)
        query, point = np.nonzero(apart <= radius)
        found.append((chosen[query], members[point]))
    return tuple(np.concatenate(side) for side in zip(*found))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` turns into that of ``b`` by exactly one edit; ``b`` is as long or one longer."""
    size = a.shape[1]
    if size == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :size], axis=1).sum(1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= size


def grouped(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct points; then the rows in order of their point, and where each point's rows start and how many they are."""
    weights = mix(np.arange(1, points.shape[1] + 1, dtype=np.uint64) * MIX_A)
    keys = mix(points.astype(np.uint64) @ weights)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return points[order[starts]], order, starts, np.diff(starts, append=len(order))


class Cell:
    """The words of one length that live in a cell, best first."""

    def __init__(self, words: np.ndarray, length: int):
        self.length, self.letters = length, letters(words, length)
        counts = letter_counts(self.letters)
        self.used = counts.any(0)
        self.points, *self.members = grouped(self.own_axes(counts))
        self.tree = grow_tree(self.points, LEAF_POINTS, tight=True)

    def own_axes(self, counts: np.ndarray) -> np.ndarray:
        """Counts on the axes that the cell's words use; the other letters are one more axis, as it is 0 for all of them."""
        others = counts[:, ~self.used].sum(1, dtype=counts.dtype)
        return np.column_stack([counts[:, self.used], others])

    def pairs(self, counts: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of pairs (query, word) whose letter counts are close."""
        points, asked, asked_from, n_asked = grouped(self.own_axes(counts))
        order, start, size = self.members
        for first in range(0, len(points), BLOCK_QUERIES):
            query, point = close_points(self.tree, self.points, points[first : first + BLOCK_QUERIES], radius)
            query += first
            ends = np.cumsum(n_asked[query] * size[point])
            done = 0
            while done < len(query):
                stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + BLOCK_PAIRS, "right")))
                q, p = query[done:stop], point[done:stop]
                many = n_asked[q] * size[p]
                place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                row, column = np.divmod(place, np.repeat(size[p], many))
                yield asked[np.repeat(asked_from[q], many) + row], order[np.repeat(start[p], many) + column]
                done = stop

    def near(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query: how many words are near, and the first of them (the number of words if none)."""
        count, first = np.zeros(len(words), np.int64), np.full(len(words), len(self.letters))
        own = letters(words, length)
        for query, word in self.pairs(letter_counts(own), RADIUS[self.length - length]):
            short, long = own[query], self.letters[word]
            if length > self.length:
                short, long = long, short
            true = one_edit_apart(short, long)
            count += np.bincount(query[true], minlength=len(words))
            np.minimum.at(first, query[true], word[true])
        return count, first


FOUND = pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()), ("form_n", pa.int64()),
                   ("form", pa.string())])


def search_cell(rows: pa.Table) -> pa.Table:
    """What a cell's words are to each word that lives in it or visits it; visitors without a near word are left out."""
    words, n, home = (rows[name].to_numpy() for name in ("word", "n", "home"))
    own, own_n = words[home].astype(str), n[home]
    if not len(own):
        return FOUND.empty_table()
    order = np.lexsort((own, -own_n))
    own, own_n = own[order], own_n[order]
    cell = Cell(own, len(own[0]))
    sizes = np.array([len(word) for word in words])
    parts = []
    for size in np.unique(sizes):
        group = np.flatnonzero(sizes == size)
        count, first = cell.near(words[group].astype(str), int(size))
        told = (count > 0) | home[group]
        group, count, first = group[told], count[told], np.minimum(first[told], len(own) - 1)
        none = count == 0
        parts.append(pa.table([pa.array(words[group], pa.string()), pa.array(n[group]), pa.array(count),
                               pa.array(own_n[first], mask=none), pa.array(own[first].astype(object), pa.string(), mask=none)],
                              schema=FOUND))
    return pa.concat_tables(parts)


def cell_trees(words: DataFrame) -> dict[int, list[Box]]:
    """By length of the word, the tree whose leaves are the cells, grown on a sample of at most about ``SAMPLE_WORDS``."""
    grain = 1 << 30
    share = min(1.0, SAMPLE_WORDS / max(1, words.count()))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(grain)) < int(share * grain)).select("word").toPandas()["word"]
    return {int(size): grow_tree(letter_counts(letters(group.to_numpy().astype(str), int(size))),
                                 max(1, int(CELL_WORDS * share)), tight=False)
            for size, group in sample.groupby(sample.str.len())}


def visits(words: DataFrame) -> DataFrame:
    """A row per word and cell that it lives in or visits: ``length``, ``cell``, ``home``, ``word`` and ``n``.

    There are as many partitions as cells, since a cell takes far more work than its size tells.
    """
    grown = cell_trees(words)
    trees = words.sparkSession.sparkContext.broadcast(grown)
    n_cells = sum(not box.halves for tree in grown.values() for box in tree)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_numpy(zero_copy_only=False)
            sizes = np.array([len(word) for word in words])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                points = letter_counts(letters(words[rows].astype(str), size))
                for more, radius in RADIUS.items():
                    # A length too rare to be in the sample has a single cell.
                    tree = trees.value.get(size + more) or grow_tree(points[:1], 1, tight=False)
                    for number, chosen, away in leaves_near(tree, points, radius):
                        told = batch.take(pa.array(rows[chosen]))
                        same = lambda value: pa.array(np.full(len(chosen), value, np.int32))
                        yield pa.RecordBatch.from_arrays(
                            [same(size + more), same(number), pa.array((away == 0) & (more == 0)), told["word"], told["n"]],
                            ["length", "cell", "home", "word", "n"])

    return (words.select("word", "n").mapInArrow(placed, "length int, cell int, home boolean, word string, n long")
            .repartition(max(1, n_cells), "length", "cell"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.  Words without a form are absent.

    Each step doubles the distance followed.  A form is at least twice as
    frequent as its word, so the number of steps hardly grows with the table.
    """
    links = kept(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        beyond = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = kept(links.join(beyond, "root", "left"))
        if followed.where("next IS NOT NULL").isEmpty():
            return links
        links = followed.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual spelling of each word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has a row per occurrence in its column ``word``; other columns are
    ignored.  Words shorter than ``least_length`` or rarer than ``least_count``
    are left out, as are nulls.  ``n_near`` counts the words exactly one edit
    away.  The most frequent of them (the first in code-point order among
    equals) is the word's ``form`` if it is ``ratio`` times as frequent, else
    null.  ``root`` follows forms to the last one; a word without a form is its
    own root.  An empty table gives an empty result.
    """
    counted = kept(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_count))
    searched = visits(counted).groupBy("length", "cell").applyInArrow(
        search_cell, "word string, n long, n_near long, form_n long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form")))
    merged = searched.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    forms = kept(merged.select("word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"),
                               F.when(usual, -F.col("best.rank")).alias("form_n")))
    return (forms.join(last_forms(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
