"""Classifiers, encoder, packing and page extraction on small texts made up for the tests."""

import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import bpe, language, main_text, packing, quality

WORDS = {
    "en": "the quick house and with under light which morning through water".split(),
    "de": "der schnelle haus und mit unter licht welche morgen durch wasser straße".split(),
    "fr": "le rapide maison et avec sous lumière quelle matin près l'eau été".split(),
}


def sentences(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS[lang], k=rng.randint(6, 30))).capitalize() + "." for _ in range(n)]


def test_language_on_texts_not_seen(spark):
    rows = [(t, lang) for lang in WORDS for t in sentences(lang, 40, 1)]
    model = language.fit(spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string"))
    fresh = [(t, lang) for lang in WORDS for t in sentences(lang, 40, 2)]
    found = language.identify(spark.createDataFrame(fresh, "text string, lang string"), model)
    assert found.where("language.lang_pred <> lang").count() <= 2


def test_language_of_odd_rows(spark):
    model = language.fit(spark.createDataFrame([("the house", "en"), ("das haus", "de")], "text string, lang string"))
    docs = spark.createDataFrame([(None, 1), ("", 2), ("12 !? 3", 3), ("the the " * 200_000, 4)], "text string, score int")
    rows = {r.score: r.language for r in language.identify(docs, model).collect()}
    assert [rows[k].lang_pred for k in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert rows[1].score == 0 and 0.9 < rows[4].score <= 1
    blind = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r.language.lang_pred for r in language.identify(docs, blind).collect()} == {"und"}


def test_language_is_found_once_for_each_text(spark, tmp_path):
    model = language.fit(spark.createDataFrame([("the house", "en"), ("das haus", "de")], "text string, lang string"))
    spark.createDataFrame([("the",), ("12",)], "text string").write.parquet(f"{tmp_path}/docs")
    found = language.identify(spark.read.parquet(f"{tmp_path}/docs"), model).where("language.lang_pred <> 'und'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and found.count() == 1


def test_quality_on_held_out_texts(spark):
    good = sentences("en", 300, 3)
    junk = [t.upper().replace(" ", "!! ") if k % 2 else t.replace(" ", " | ") for k, t in enumerate(sentences("en", 300, 4))]
    rows = [(k, t, int(k < 300)) for k, t in enumerate([*good, *junk])]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, quality int")
    train = docs.where("doc_id % 3 <> 0")
    model = quality.fit(train.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = quality.score(docs, model)
    wrong = scored.where("doc_id % 3 = 0 AND (quality_score >= 0.5) <> (quality = 1)").count()
    assert wrong <= 4
    assert scored.where("quality_score BETWEEN 0 AND 1").count() == docs.count()


def test_quality_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score(docs, model).first().quality_score == pytest.approx(0.5)


def test_encoder_equals_the_tokenizers_library():
    path = bpe.vocabulary_path()
    library, own = Tokenizer.from_file(path), bpe.encoder(path)
    rng = random.Random(5)
    alphabet = "aeinorst  \n\t'.,0189éßñ中🎉 ́"
    texts = ["", " ", "<|endoftext|>", "a<|endoftext|> b", "x" * 3000, " " * 2000 + "y", "It's we'll"]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(400)]
    for text, ids in zip(texts, own.encode_batch(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_encoding_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a b")], "doc_id long, text string")
    rows = bpe.encode_documents(docs, bpe.vocabulary_path()).collect()
    assert sorted((len(r.ids), r.decoded) for r in rows) == [(0, ""), (0, ""), (2, "a b")]


def test_packing_places_every_token_once(spark):
    texts = [None, "", *sentences("en", 150, 6), " ".join(sentences("de", 300, 7)), "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack(docs, bpe.vocabulary_path()).toPandas()
    own = bpe.encoder(bpe.vocabulary_path())
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.append(own.encode_batch([texts[doc_id] or ""])[0], 0).astype("<u4")
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert pieces["length"].sum() == len(ids) == pieces["doc_tokens"].iloc[0]
        assert pieces["ids_crc32"].tolist() == [
            zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces["start"], pieces["length"])]
    assert rows["doc_id"].nunique() == len(texts)
    partial = 0
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        partial += pieces["length"].sum() not in packing.TIERS
    assert partial <= 3
    assert packing.pack(docs.limit(0), bpe.vocabulary_path()).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Head &amp; line</h1><p>First <b>bo</b>ld  part.<br>Next line.<p>Short<form><input>Name</form>
<section class="comments"><p>A reader says something long enough to look like an article, does it not?</p></section></article>
<aside>More stories</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text_leaves_out_boilerplate():
    assert main_text.main_text(PAGE) == "Head & line First bold part. Next line. Short"


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><p>{}</p></body>',
    '<html class="widget"><body class="comments-open social"><p>{}</p></body></html>',
    '<div class="has-sidebar content"><p>{}</p><div class="sidebar">Other things.</div></div>',
    '<div class="page sidebar-right"><article><p>{}</p></article><div class="sidebar">Other things.</div></div>',
    '<div id="widget"><div><main class="banner"><p>{}</p></main></div></div>',
    '<article class="post category-social"><p>{}</p></article>'
    '<div id="comments"><b>Two comments.</b><article class="comment">I like it.</article></div>',
])
def test_names_around_an_article_do_not_drop_it(page):
    text = "The river rose in the night, and the bridge was closed."
    assert main_text.main_text(page.format(text)) == text


def test_neighbours_decide_about_short_blocks():
    page = ('<nav><a href="/">Home</a></nav><h1>The river</h1><p>It rose in the night, and the old bridge was closed.</p>'
            '<p>More soon</p><div class="notice">We use cookies.</div><footer>Imprint</footer>')
    assert main_text.main_text(page) == "The river It rose in the night, and the old bridge was closed. More soon"
    alone = [b.text for b in main_text.page_blocks(page) if b.score > 0]
    assert alone == ["It rose in the night, and the old bridge was closed."]


def test_part_of_a_name_is_a_hint_only():
    page = ('<article><p>The firm grew.</p><div class="share-price"><p>Its shares rose by a tenth.</p></div>'
            '<div class="share"><p>Tell your friends.</p></div></article>')
    assert main_text.main_text(page) == "The firm grew. Its shares rose by a tenth."


def test_captions_of_figures_are_text():
    page = ('<article><p>The river rose.</p><figure><img src="a.png"><figcaption>The old bridge</figcaption></figure>'
            '<p>It was closed.</p></article><footer>Imprint</footer>')
    assert main_text.main_text(page) == "The river rose. The old bridge It was closed."


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<div"), (4, "<nav>only</nav>")], "text int, html string")
    assert [r.text for r in main_text.extract(pages).collect()] == ["", "", "", ""]


def test_minimum_cut_equals_trying_all_labellings():
    rng = random.Random(8)
    for _ in range(60):
        n = rng.randint(1, 8)
        excess = [rng.randint(-6, 6) + 0.5 for _ in range(n)]
        edges = [(a, b, rng.randint(1, 4)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        cost = lambda kept: (sum(e for k, e in enumerate(excess) if e > 0 and k not in kept)
                             - sum(excess[k] for k in kept if excess[k] < 0)
                             + sum(c for a, b, c in edges if (a in kept) != (b in kept)))
        best = min(cost({k for k in range(n) if bits >> k & 1}) for bits in range(1 << n))
        assert cost(main_text.source_side(excess, edges)) == pytest.approx(best)
