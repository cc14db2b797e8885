"""Near duplicates: an exact Jaccard join on word shingles.

Shingles are ordered by their 64-bit hash, and this global order is cut into
fragments.  The fragments serve twice.

*Candidates.*  Two linked sets differ in at most k shingles, k following from
their sizes and the threshold.  Cut into more than k fragments, at least one
fragment without a difference remains, so linked sets share the digest of a
whole fragment.  Shingles that many documents have are left out of the
digests: without them two sets differ in no more shingles than before, so no
candidate is lost whichever are left out, and passages that many documents
share make no candidates.  There are a quarter more fragments than that takes, so a
linked set has a known number of fragments in common with others; sets that
merely share a passage with others have fewer and are left out.

*Overlaps.*  The shingles that two sets don't share are counted fragment by
fragment and summed per pair.

A group of thousands of near copies would make millions of pairs.  Instead,
each set is compared with one leader of its group, and further pairs follow
from their differences to a common centre C (the leader, corrected by what most
of the group has).  With D(x) = x xor C, two sets differ in
|D(x)| + |D(y)| - 2 |D(x) and D(y)| shingles.  So pairs without a common
difference are linked if |D(x)| + |D(y)| is small enough; then both are also
linked to the set nearest to C, and that link suffices.  Other pairs are found
by the differences that they share, which few do.  No link between different
texts is lost, as far as groups of linked documents go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components, if_small, kept
from strata.llm.text import MIX_A, MIX_B, mix, shingles, word_hashes

CLASS_RATIO = 1.6
PARTS = 4
SHORT_BITS = 40
FILTER_BITS = 28
BLOCK_ROWS = 256
LEAST_COMMON = 4
MOST_COMMON = 1 << 18


def _set_id(found: np.ndarray) -> int:
    """A 64-bit id of a set of shingles."""
    return int(mix(np.array([mix(found * MIX_B).sum() + np.uint64(len(found))]))[0].astype(np.int64))


def size_class(size: int) -> int:
    return math.floor(math.log(size) / math.log(CLASS_RATIO) + 1e-9)


def fragment_keys(found: np.ndarray, percent: int, common: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Keys of which sets linked at ``percent`` share at least one, unless they are equal.

    The keys come in one or more lists, each with the number of its keys that a
    set shares with any set it is linked to through that list.

    Fragments depend on the class of the larger set's size, so a set has keys
    for its own class and, if a larger partner may be there, for the next.  An
    empty fragment can't be a key.  A set with too few others also gets its
    first shingles as keys: linked sets share one of these, too, or have hardly
    any shingle that isn't common.  Those sets get their first shingles of all.
    """
    size = len(found)
    first = size - math.ceil(size * percent / 100 - 1e-9) + 1
    every = found
    if len(common):
        found = found[common[np.minimum(np.searchsorted(common, found), len(common) - 1)] != found]
    keys = []
    own = size_class(size)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(found * MIX_A + np.uint64(1)))))
    for level in range(own, size_class(int(size * 100 / percent + 1e-9)) + 1):
        largest = math.floor(CLASS_RATIO ** (level + 1) + 1e-9)
        differences = 2 * largest * (100 - percent) // (100 + percent)
        if not differences:
            continue
        count = differences + 2 + differences // 4
        cuts = (np.arange(count + 1, dtype=np.float64) * (2.0**64 / count))[1:-1].astype(np.uint64)
        bounds = np.concatenate(([0], np.searchsorted(found, cuts), [len(found)]))
        filled = np.flatnonzero(np.diff(bounds))
        label = mix(np.uint64(level << 32) + filled.astype(np.uint64))
        own_keys = [mix(sums[bounds[filled + 1]] - sums[bounds[filled]] + label)]
        if len(filled) <= differences:
            own_keys.append(mix(found[:first] ^ mix(np.array([2 * level], np.uint64))))
            if len(found) < first:
                own_keys.append(mix(every[:first] ^ mix(np.array([2 * level + 1], np.uint64))))
        keys.append((max(1, len(filled) - differences), np.concatenate(own_keys)))
    return keys


def common_shingles(docs: DataFrame, words: int, total: int) -> np.ndarray:
    """Shingles of many documents, sorted; ``total`` is the number of shingles of all ``docs``.

    Every document is counted, in blocks of which each reports the shingles
    that several of its documents have.  A shingle is common if the reports add
    up to a fixed share of ``total``, so there are at most ``MOST_COMMON``.
    Counts can be too low, by less than ``LEAST_COMMON`` for each block.
    """

    def report(found: list[np.ndarray]) -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(found), return_counts=True)
        often = n >= LEAST_COMMON
        return pa.RecordBatch.from_arrays([pa.array(shingle[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for text in batch["text"]:
                found = shingles(word_hashes(text.as_py() or ""), words)
                if size + len(found) > LEAST_COMMON * MOST_COMMON:
                    yield report(block)
                    block, size = [], 0
                block.append(found)
                size += len(found)
        yield report(block)

    counted = (docs.select("text").mapInArrow(listed, "shingle long, n long")
               .groupBy("shingle").agg(F.sum("n").alias("n"))
               .where(F.col("n") * MOST_COMMON >= total).select("shingle").toArrow())
    return np.sort(counted["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def set_ids(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` (null without words) of each document."""

    @F.pandas_udf("n_shingles long, set_id long")
    def sign(texts: pd.Series) -> pd.DataFrame:
        sizes, ids = [], []
        for text in texts:
            found = shingles(word_hashes(text or ""), words)
            sizes.append(len(found))
            ids.append(_set_id(found) if len(found) else None)
        return pd.DataFrame({"n_shingles": sizes, "set_id": pd.array(ids, "Int64")})

    return docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each of the ``keys`` that occur more than once.

    Its size is fixed.  Other keys can fall on the same bits, the more the
    larger the corpus, so keys that pass still have to be counted.  Most keys
    occur once; they are told apart by a part of their bits, as that is all
    that has to be shuffled for it.
    """
    bit = F.shiftrightunsigned("short", SHORT_BITS - FILTER_BITS)
    shared = (keys.select(F.shiftrightunsigned("key", 64 - SHORT_BITS).alias("short"))
              .groupBy("short").count().where("count > 1"))
    maps = (shared.select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND(F.lit(2**15 - 1)).alias("bit"))
            .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    out = np.zeros((2 ** (FILTER_BITS - 15), 2**12), np.uint8)
    for part, bits in zip(maps["part"].to_pylist(), maps["bits"]):
        out[part] = np.frombuffer(bits.as_py(), np.uint8)
    return out.ravel()


def passing(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """The keys whose bit is set."""
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return keys[(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]


def candidate_keys(docs: DataFrame, words: int, percent: int, common: Broadcast,
                   bitmap: Broadcast | None = None) -> DataFrame:
    """The lists of ``keys`` of each document with words, and how many of them are ``needed``.

    With a ``bitmap`` only the keys that pass it are listed.  Results leave a
    task in small blocks, so its memory does not depend on the batch size.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows, lists = [], [np.zeros(0, np.uint64)]
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    found = shingles(word_hashes(text.as_py() or ""), words)
                    if len(found):
                        set_id = _set_id(found)
                        for level, (needed, keys) in enumerate(fragment_keys(found, percent, common.value)):
                            rows.append((doc_id, set_id, level, needed))
                            lists.append(passing(keys, bitmap.value) if bitmap else keys)
                columns = list(zip(*rows)) or [()] * 4
                ends = np.cumsum([len(keys) for keys in lists]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists).view(np.int64)))],
                    ["doc_id", "set_id", "level", "needed", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        listed, "doc_id long, set_id long, level int, needed int, keys array<long>")


def shingle_parts(docs: DataFrame, words: int) -> DataFrame:
    """``set_id``, ``size`` and ``parts``: the shingles in ``PARTS`` fragments of the global order."""

    @F.pandas_udf("set_id long, size long, parts array<array<long>>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(word_hashes(text or ""), words)
            bounds = np.searchsorted(found >> np.uint64(32), np.arange(1, PARTS, dtype=np.uint64) * (2**32 // PARTS))
            rows.append((_set_id(found), len(found), [p.view(np.int64) for p in np.split(found, bounds)]))
        return pd.DataFrame(rows, columns=["set_id", "size", "parts"])

    return docs.select(cut("text").alias("s")).select("s.*")


def well_shared(members: DataFrame, rounds: int = 2) -> DataFrame:
    """``members`` without keys of a single set and without sets that share fewer keys than a linked one.

    Leaving out a set can leave a key with a single set, hence the rounds.
    """
    for _ in range(rounds):
        shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
        members = members.join(shared, "key")
        strong = (members.groupBy("set_id", "level").agg(F.count("*").alias("n"), F.max("needed").alias("least"))
                  .where("n >= least").select("set_id", "level"))
        members = kept(members.join(if_small(kept(strong)), ["set_id", "level"]))
    return members.select("set_id", "key")


def candidate_leaders(docs: DataFrame, plain: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (``leader``, ``member``) of sets such that sets with a common key have a common leader.

    The leader of a key is the set that shares most keys with others: in a
    group of edited copies that is the least edited one.  ``plain`` has the set
    of each document.  Keys are worked out twice, as that is cheaper than to
    store them; the second time most of those that occur once are left out.
    """
    context = docs.sparkSession.sparkContext
    sets = plain.where("set_id IS NOT NULL")
    firsts = sets.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = kept(sets.select("doc_id", "set_id").join(firsts, "set_id").where("doc_id > first")
                  .select("doc_id", "set_id"))
    copies = if_small(copies)
    total = plain.agg(F.sum("n_shingles")).first()[0] or 0
    common = context.broadcast(common_shingles(docs, words, total))

    def keyed(bitmap: Broadcast | None) -> DataFrame:
        return (candidate_keys(docs, words, percent, common, bitmap).join(copies, ["doc_id", "set_id"], "left_anti")
                .select("set_id", "level", "needed", F.explode("keys").alias("key")))

    members = well_shared(kept(keyed(context.broadcast(key_filter(keyed(None)))).distinct()))
    weight = members.groupBy("set_id").agg(F.count("*").alias("weight"))
    leaders = (members.join(weight, "set_id").groupBy("key")
               .agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("leader")))
    return (members.join(leaders, "key").where("set_id <> leader")
            .select("leader", F.col("set_id").alias("member")).distinct())


def _xor(a: str, b: str) -> Column:
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def links(docs: DataFrame, plain: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between set ids that connect all sets of a similarity of ``percent`` or more."""
    far, near = 100 + percent, 100 - percent   # linked: far * differences <= near * (size + size)
    pairs = kept(candidate_leaders(docs, plain, words, percent))
    pairs = pairs.join(pairs.groupBy("leader").agg((F.count("*") > 1).alias("several")), "leader")
    active = pairs.select(F.explode(F.array("leader", "member")).alias("set_id")).distinct()
    chosen = kept(plain.join(active, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    texts = docs.join(if_small(chosen.select("doc_id")), "doc_id", "left_semi")
    parts = kept(shingle_parts(texts, words).dropDuplicates(["set_id"])
                 .select("set_id", "size", F.posexplode("parts").alias("part", "shingles")))

    side = lambda name: parts.select(F.col("set_id").alias(name), "part", F.col("shingles").alias(f"{name}_shingles"),
                                     F.col("size").alias(f"{name}_size"))
    compared = kept(pairs.join(side("member"), "member").join(side("leader"), ["leader", "part"])
                    .withColumn("apart", _xor("member_shingles", "leader_shingles"))
                    .select("leader", "member", "part", "leader_size", "member_size", F.size("apart").alias("n_apart"),
                            F.when(F.col("several"), F.col("apart")).alias("apart")))
    excess = (F.sum("n_apart") * far - F.first("member_size") * near).alias("excess")
    led = kept(compared.groupBy("leader", "member").agg(excess, F.first("leader_size").alias("leader_size"))
               .withColumn("led", F.col("excess") <= F.col("leader_size") * near))
    found = led.where("led").select(F.col("leader").alias("a"), F.col("member").alias("b"))

    # Groups where some pair of members is not connected by its leader yet.
    sizes = led.groupBy("leader").agg(F.count("*").alias("members"), F.count_if(~F.col("led")).alias("loose"))
    open_groups = kept(sizes.where("members > 1 AND loose > 0").select("leader", "members"))
    group = compared.join(open_groups, "leader")
    common = (group.select("leader", "part", "members", F.explode("apart").alias("shingle"))
              .groupBy("leader", "part", "shingle").agg(F.count("*").alias("n"), F.first("members").alias("members"))
              .where("2 * n > members").groupBy("leader", "part").agg(F.collect_list("shingle").alias("common")))
    centred = kept(group.join(common, ["leader", "part"], "left")
                   .withColumn("common", F.coalesce("common", F.array().cast("array<bigint>")))
                   .select("leader", "member", "part", "member_size", _xor("apart", "common").alias("apart"))
                   .withColumn("n_apart", F.size("apart")))
    by_shingle = centred.select("leader", "member", F.explode("apart").alias("shingle"))
    repeated = by_shingle.groupBy("leader", "shingle").count().where("count > 1").drop("count")
    repeated = kept(by_shingle.join(repeated, ["leader", "shingle"]))
    overlap = repeated.groupBy("leader", "member").agg(F.count("*").alias("most"))
    members = (centred.groupBy("leader", "member").agg(excess)
               .join(led.select("leader", "member", "led"), ["leader", "member"])
               .join(overlap, ["leader", "member"], "left").fillna(0, ["most"]))
    nearest = members.groupBy("leader").agg(F.min(F.struct("excess", "member")).alias("nearest"))
    members = kept(members.join(nearest, "leader")
                   .withColumn("central", F.col("excess") + F.col("nearest.excess") <= 0))
    found = found.unionByName(members.where("central AND member <> nearest.member")
                              .select(F.col("nearest.member").alias("a"), F.col("member").alias("b")))

    # Pairs that are linked only through differences they share.
    able = members.where(F.col("excess") + F.col("nearest.excess") <= 2 * far * F.col("most")) \
        .select("leader", "member", "excess", "most", "led", "central")
    listed = repeated.join(able, ["leader", "member"])
    other = listed.select("leader", "shingle", *[F.col(c).alias(f"other_{c}")
                                                 for c in ("member", "excess", "most", "led", "central")])
    needed = F.col("excess") + F.col("other_excess")
    shared = (listed.join(other, ["leader", "shingle"])
              .where((F.col("member") < F.col("other_member")) & (needed > 0)
                     & (needed <= 2 * far * F.least("most", "other_most"))
                     & ~(F.col("led") & F.col("other_led")) & ~(F.col("central") & F.col("other_central")))
              .groupBy("leader", "member", "other_member").agg(F.count("*").alias("n"), F.first(needed).alias("needed"))
              .where(F.col("needed") <= 2 * far * F.col("n")))
    return found.unionByName(shared.select(F.col("member").alias("a"), F.col("other_member").alias("b")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct shingles of ``words`` words, or all its
    words as one if it has fewer.  Two documents are linked if their sets have
    a Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest ``doc_id`` that links lead to.  Documents with a null text or
    without words have no shingles and are linked with nothing.  There is one
    row for each row of ``docs``.
    """
    docs = docs.select("doc_id", "text")
    plain = kept(set_ids(docs, words))
    roots = components(links(docs, plain, words, percent))
    named = plain.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
