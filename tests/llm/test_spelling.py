"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import collections
import random

import pytest

from strata.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(words, least_length=5, least_count=3):
    n = {word: count for word, count in collections.Counter(words).items()
         if count >= least_count and len(word) >= least_length}
    near = {word: sorted((v for v in n if one_edit(word, v)), key=lambda v: (-n[v], v)) for word in n}
    form = {word: near[word][0] if near[word] and n[near[word][0]] >= 2 * n[word] else None for word in n}
    rows = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (word, form[word], root, n[word], len(near[word]), n.get(form[word]))
    return rows


@pytest.mark.parametrize("cell_words", [20, 20_000])
def test_variants_equal_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    draw = random.Random(5)
    words = ["".join(draw.choices("abcé", k=draw.randint(4, 8))) for _ in range(300)]
    words = [word for word in words for _ in range(draw.randint(1, 20))] + ["z" * 200] * 3 + ["z" * 201] * 9
    table = spark.createDataFrame([(word, 1) for word in words] + [(None, 1)], "word string, n int")
    found = {row["word"]: tuple(row) for row in spelling.spelling_variants(table).collect()}
    assert found == expected_variants(words)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Éa AB-cd9ef Àb"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(tuple(row) for row in spelling.document_words(docs).collect()) == [
        (1, "ab"), (1, "cd"), (1, "ef"), (1, "Àb"), (1, "Éa")]
    assert spelling.spelling_variants(spelling.document_words(docs)).collect() == []
