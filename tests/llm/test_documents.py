"""Near duplicates, personal data, quality rules, digests and totals on rows made up for the tests."""

import collections
import importlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import digests, near_duplicates, outliers, personal_data, token_totals

SCHEMA = "doc_id long, text string"


def expected_groups(texts, n, percent):
    """Groups by comparing all pairs."""
    sets = {}
    for key, text in texts:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(sets)
    for k, a in enumerate(keys):
        for b in keys[k + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates_equal_all_pairs(spark, n, percent):
    rng = random.Random(n)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "One", "one", "a b", "A B", "a b c"]
    passage = rng.choices(words, k=60)                        # shared by texts that are otherwise different
    for size in (12, 30, 90, 200):
        base = rng.choices(words, k=size)
        for copy in range(40):                                # a family of copies with a few edits each
            edited = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                edited[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(edited))
        texts += [" ".join(passage + rng.choices(words, k=size)) for _ in range(5)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("set_id", F.lit("other"))
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicates.near_duplicate_groups(docs, n, percent).collect()}
    assert found == expected_groups(rows, n, percent)


def test_near_duplicates_of_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(7, "x y z w"), (7, "x y z w"), (3, "x y z w"), (None, None)], SCHEMA)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("3", "3"), ("7", "3"), ("7", "3"), ("None", "None")]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_common_shingles_are_counted_in_all_documents(spark, monkeypatch):
    rng = random.Random(14)
    texts = [f"{rng.randrange(6000)} x {rng.randrange(3)}" for _ in range(12_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(1)
    often = [text for text, n in collections.Counter(texts).items() if n >= 4]
    keys = {int(near_duplicates.shingles(near_duplicates.word_hashes(text), 3)[0]) for text in often}
    assert len(keys) > 100 and set(near_duplicates.common_shingles(docs, 3, len(texts)).tolist()) == keys
    monkeypatch.setattr(near_duplicates, "MOST_COMMON", 1000)      # several blocks; common: at least 12 documents
    docs = docs.unionByName(spark.createDataFrame([(k, "a b c") for k in range(40)], SCHEMA)).coalesce(1)
    assert len(near_duplicates.common_shingles(docs, 3, 12_040)) == 1


# Invented addresses and numbers.
PRIVATE = ["mail a.b@x-y.org, c_d@e.f.g_h@i.jk now", "ip 1.2.3.4.5.6.7.8 and 300.1.1.1 or 0255.1.2.3", "no data", "", None,
           "card 4539 1488 0343 6467 or 4539148803436468", "call +1 (202) 555-0147 or +12 34", "ü+49 30 1234567 ü@ü.de a@b",
           "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1", "é" * 50 + " 10.0.0.1", "\u00014539\u0001148803436467 4539-1488-0343-6467"]


def expected_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    out = []
    for kind, pattern in patterns.items():
        for found in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", found[0])
            check = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(number)))
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in found[0].split(".")),
                    "card": 13 <= len(number) <= 19 and check % 10 == 0, "phone": 9 <= len(number) <= 15}[kind]:
                out.append(f"{kind}:{found.start()}:{found.end()}")
    return ",".join(out)


def test_personal_data_by_pattern(spark):
    docs = spark.createDataFrame([*enumerate(PRIVATE), (0, PRIVATE[0])], SCHEMA)
    rows = personal_data.summary(personal_data.find(docs)).collect()
    assert len(rows) == len(PRIVATE) + 1
    for row in rows:
        assert row.spans == expected_spans(PRIVATE[row.doc_id])
    assert personal_data.find(docs.limit(0)).count() == 0


def test_personal_data_by_context(spark):
    texts = [f"some words client-phone: +1 (202) 555-{k:04d} end" for k in range(60)]
    texts += ["other words client-phone: 5550199x end", "the year 1999 passed",
              "other words client-phone:" + " " * 70 + "5550199x end"]
    found = {r.doc_id: r.spans for r in personal_data.summary(
        personal_data.find(spark.createDataFrame(list(enumerate(texts)), SCHEMA))).collect()}
    assert found[60] == "phone:26:34" and found[61] == "" and found[62] == "phone:95:103"


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "é a@b.cd, é", 5), (2, None, 6), (3, "plain", 7)], SCHEMA + ", base int")
    rows = {r.doc_id: r for r in personal_data.mask(docs).collect()}
    assert (rows[1].text, rows[1].base, rows[2].text, rows[3].text) == ("é <email>, é", 5, None, "plain")


def test_counts_of_quality_rules():
    text = "a b c d e f\na b c d e f\n\n x # $|\nx  y"
    n_words, chars, symbols, doubled, repeats, _ = outliers.measure(text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    assert (n_words, chars, symbols, doubled, repeats) == (len(words), sum(map(len, words)), 3, 1, len(covered))


def test_quality_rules_reject_outliers_only(spark):
    rng = random.Random(9)
    plain = lambda: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200)))
    rows = [(k, plain(), "en", "web") for k in range(300)]
    rows += [(1000 + k, plain().replace(" ", "### "), "en", "web") for k in range(20)]
    rows += [(2000, None, None, None), (2001, "too short", "en", "x")]
    found = {r.doc_id: r.kept for r in outliers.judge(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(found[k] for k in range(300)) >= 298
    assert not any(kept for k, kept in found.items() if k >= 1000) and len(found) == 322


def test_small_groups_are_judged_alike(spark):
    rng = random.Random(12)
    vector = lambda: [rng.gauss(0, 0.5) for _ in outliers.STATISTICS]
    rows = [(k, "en", "big", vector()) for k in range(600)] + [(k, "en", "small", vector()) for k in range(1000, 1199)]
    rows += [(2000, "en", "small", [3.0] * 7), (2001, "en", "alone", [3.0] * 7), (2002, None, None, [0.1] * 7)]
    schema = "doc_id long, lang string, source string, x array<double>"
    far = lambda rows: {r.doc_id: r.distance for r in outliers.robust_distances(spark.createDataFrame(rows, schema)).collect()}
    before, after = far(rows), far(rows + [(3000, "en", "small", vector())])
    assert len(before) == len(rows) and min(before[2000], before[2001]) > 40 and before[2002] < 5
    assert all(abs(after[k] - d) < 0.5 + 0.15 * d for k, d in before.items())     # one more row makes no jump
    assert outliers.robust_distances(spark.createDataFrame([], schema)).count() == 0


def test_keys_of_several_sets_pass_the_filter(spark):
    keys = np.random.default_rng(13).integers(0, 2**64, 3000, np.uint64)
    twice = spark.createDataFrame([(int(k),) for k in np.concatenate((keys, keys[:1000])).view(np.int64)], "key long")
    bitmap = near_duplicates.key_filter(twice)
    assert (near_duplicates.passing(keys[:1000], bitmap) == keys[:1000]).all()
    assert len(near_duplicates.passing(keys[1000:], bitmap)) < 20
    assert not near_duplicates.key_filter(twice.limit(0)).any()


def expected_digest(text):
    """Quartile codes of hashed byte triplets, counted one by one."""
    data, counts = text.encode(), [0] * digests.BUCKETS
    for a, b, c in zip(data, data[1:], data[2:]):
        counts[((a << 16 | b << 8 | c) * (int(digests.MIX_A) >> 32 | 1)) % 2**32 >> 24] += 1
    ranked = sorted(counts)
    codes = [sum(n > ranked[digests.BUCKETS * k // 4 - 1] for k in (1, 2, 3)) for n in counts]
    packed = [codes[k] << 6 | codes[k + 1] << 4 | codes[k + 2] << 2 | codes[k + 3] for k in range(0, len(codes), 4)]
    return bytes([round(math.log2(len(data) + 1) * 8), *packed]).hex()


def test_digests_count_triplets(spark):
    rng = random.Random(10)
    texts = [None, "", "ab", "same text here", "same text here"]
    texts += [" ".join(rng.choices(["alpha", "beta", "gämma", "delta", "the", "of"], k=n)) for n in (5, 90, 3000)]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], SCHEMA + ", fingerprint string")
    rows = digests.with_fingerprint(docs).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {k: expected_digest(text or "") for k, text in enumerate(texts)}
    assert digests.with_fingerprint(docs.limit(0)).count() == 0


def test_likeness_falls_with_edits():
    rng = random.Random(11)
    words = ["alpha", "beta", "gamma", "delta", "the", "of", "omega", "sigma"]
    text = rng.choices(words, k=400)
    found = digests.digests([" ".join(text), " ".join(text[:380] + rng.choices(words, k=20)), "0123456789 " * 200])
    same, edited, other = digests.likeness(found[[0, 0, 0]], found)
    assert same == 1 and same >= edited > other >= 0


def test_token_totals_follow_changes(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long, characters long"
    rows = lambda *r: spark.createDataFrame([(k, s, "en", "v1", t, 5 * t) for k, s, t in r], schema)
    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    state = lambda: {r.source: (r.documents, r.tokens) for r in totals.totals().collect()}
    for _ in range(2):                                       # a batch that is committed again counts once
        totals.commit("1", token_totals.signed_changes(None, rows((1, "a", 10), (2, "a", 20), (3, "b", 5))))
    assert state() == {"a": (2, 30), "b": (1, 5)}
    totals.commit("2", token_totals.signed_changes(rows((2, "a", 20), (3, "b", 5)), rows((2, "a", 7))))
    assert state() == {"a": (2, 17)}
    totals.commit("2", token_totals.signed_changes(None, rows()))   # nothing is left of the batch
    assert state() == {"a": (2, 30), "b": (1, 5)}


def test_pipeline_stages_keep_the_columns(spark, sf_small):
    pipeline = importlib.import_module("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).unionByName(docs.limit(5))
    current = docs.unionByName(odd)
    for name, stage in pipeline.STAGES[:-1]:
        result = stage(spark, current, sf_small)
        assert result.columns == docs.columns
        current = spark.createDataFrame(result.collect(), docs.schema)
        assert 0 < current.count()
    assert current.groupBy("doc_id").count().where("count > 1").count() == 0
    packed = pipeline.STAGES[-1][1](spark, current, sf_small)
    assert packed.select("doc_id").distinct().count() == current.count()
