"""Array views of texts shared by the text operators.

Python strings are turned into flat numpy arrays, one array for a block of
texts, so that per-character work is vectorised.  Blocks are cut by their
total length, which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_CHARS = 1 << 20
SPACE = 0x20

# Multipliers of the 64-bit mixing steps (odd constants with well-spread bits).
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xBF58476D1CE4E5B9)
MIX_C = np.uint64(0x94D049BB133111EB)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def blocks(texts: Sequence[str], max_chars: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` of at most ``max_chars`` characters, or one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def offsets(lengths: Sequence[int]) -> np.ndarray:
    """Start of each item in the flat array, followed by the total length."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=out[1:])
    return out


def code_points(texts: Sequence[str]) -> np.ndarray:
    """The code points of all texts, one after another."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def letter_table() -> np.ndarray:
    """For each code point: its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, SPACE, np.uint32)
    for point in range(0x41, 0x33480):  # no letters are assigned beyond
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_B
    values = (values ^ (values >> np.uint64(27))) * MIX_C
    return values ^ (values >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base, inverse = int(MIX_A), pow(int(MIX_A), -1, 1 << 64)
    up, down = np.full(size, base, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(text: str, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word of a text, by default with A-Z taken as a-z.

    Words are runs of anything but the space and the control characters 9 to
    13.  The hash of a word is a difference of two running sums over the
    text's bytes, so the cost does not depend on the number of words.
    """
    encoded = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(encoded.lower() if fold_case else encoded, np.uint8)
    gap = (data == SPACE) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = 1 << max(12, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-word shingles.

    With fewer words than ``n`` the whole sequence is the only shingle;
    without words there is none.
    """
    if not len(words):
        return words
    n = min(n, len(words))
    last = len(words) - n + 1
    value = np.full(last, n, np.uint64)
    for k in range(n):
        value = mix(value * MIX_A + words[k : k + last])
    return np.unique(value)
