"""Secrets in texts and code: fixed patterns, and strings that nothing nearby explains.

Assigned passwords and tokens, access key ids and long hexadecimal strings are
matched by fixed patterns.  Other secrets show by their novelty.  A string after
a word such as ``key`` or ``credential`` is compressed with zstandard, primed once
with the identifiers that are common in such texts and once with the text around
it.  Names, paths and repeats then shrink to a few bytes; a random string doesn't.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "novel"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
SPARSE_HEX = re.compile("[0-9a-f]{6}")   # what is left of such a string in every fourth character

STEMS = ["secret", "token", "passw", "pwd", "credential", "auth", "bearer", "private", "signature"]
ENDS = ["key", "cert", "pass"]   # only at the end of a word
CUE = re.compile(f"{'|'.join(STEMS)}|(?:{'|'.join(ENDS)})s?(?![a-z])", re.I | re.A)
CANDIDATE = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
IDENTIFIER = "[A-Za-z_]{4,24}"
CUE_CHARS = 48         # how far before a string its cue may start
AROUND_CHARS = 256     # how much text on each side primes the compressor
PIECE = 48             # longer literals would be entropy-coded, which hides how random they are
NOVEL = 0.75           # the share of a string's bytes that must remain
DICTIONARY_WORDS = 5000

SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of each match of the fixed patterns, in order."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if SPARSE_HEX.search(text[::4]):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def has_cue(text: str) -> bool:
    low = text.lower()
    return any(stem in low for stem in STEMS + ENDS)


def primed(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor that has just seen ``content``."""
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)


def added_bytes(compressor: zstandard.ZstdCompressor, value: bytes) -> int:
    """By how many bytes ``value`` makes the compressed text longer."""
    nothing = len(compressor.compress(b""))
    return sum(len(compressor.compress(value[at : at + PIECE])) - nothing for at in range(0, len(value), PIECE))


def novel_spans(text: str, found: list[tuple[int, int, int]], identifiers: zstandard.ZstdCompressor
                ) -> list[tuple[int, int, int]]:
    """Strings in a sensitive context that neither the identifiers nor the text around them explain."""
    if not has_cue(text):
        return []
    spans, others, reach = [], iter(found), 0
    ahead = next(others, None)
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while ahead and ahead[0] < end:
            reach, ahead = max(reach, ahead[2]), next(others, None)
        value = match[0]
        plain = value.isdigit() or value.isalpha() and value[1:].islower()
        if reach > start or plain or not CUE.search(text, max(0, start - CUE_CHARS), start):
            continue
        least = NOVEL * len(value)
        if added_bytes(identifiers, value.encode()) < least:
            continue
        around = text[max(0, start - AROUND_CHARS) : start] + "\n" + text[end : end + AROUND_CHARS]
        if added_bytes(primed(around.encode("utf-8", "replace")), value.encode()) >= least:
            spans.append((start, KINDS.index("novel"), end))
    return spans


def common_identifiers(docs: DataFrame, words: int = DICTIONARY_WORDS) -> bytes:
    """The identifiers found in most texts with a sensitive word, most common last, as zstandard prefers it.

    All such texts are counted; only the ``words`` most common identifiers form
    the dictionary.  They have no digits, so copies of a secret don't get in.
    """
    found = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)))).alias("word")
    has_stem = reduce(or_, [F.lower("text").contains(stem) for stem in STEMS + ENDS])
    top = (docs.where(has_stem).select(found).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(words).toPandas()["word"])
    return "\n".join(reversed(top.tolist())).encode()


def find(docs: DataFrame) -> DataFrame:
    """Secrets in each document: ``doc_id`` and the arrays of spans ``base`` and ``spans``.

    ``base`` holds the matches of the fixed patterns; ``spans`` also those found by
    their novelty.  Both are in order of their start, then of ``KINDS``; positions
    count code points.  Null and empty texts have none.  There is one row for each
    row of ``docs``, whose other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(common_identifiers(docs))

    def search(texts: pd.Series) -> pd.DataFrame:
        identifiers = primed(known.value)
        named = lambda spans: [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]
        rows = []
        for text in texts:
            base = base_spans(text or "")
            rows.append((named(base), named(sorted(base + novel_spans(text or "", base, identifiers)))))
        return pd.DataFrame(rows, columns=["base", "spans"])

    return docs.select("doc_id", F.pandas_udf(search, f"base {SPANS}, spans {SPANS}")("text").alias("s")).select("doc_id", "s.*")


def summary(found: DataFrame) -> DataFrame:
    """Counts per fixed pattern, a digest of their matches, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
