"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A text is split into pieces (words with their leading space, numbers, runs of
symbols or white space) that merge independently.  Each piece keeps the ranks
of its adjacent pairs in the leaves of a segment tree, whose root holds the
smallest rank and, among equals, the leftmost pair.  Merging the root's pair
changes three leaves, and each change climbs to the root in logarithmic time.
The trees of many pieces are rows of one array, so a step merges one pair in
each of them at once.  Pieces met before come from a bounded cache.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import blocks

# Pieces of the byte-level vocabularies: English contractions, then letters,
# digits or symbols with an optional leading space, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NO_PAIR = np.int64(1) << 62
CACHE_PIECES = 200_000
CELLS = 1 << 18
BATCH_CHARS = 1 << 21


@cache
def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _set_leaves(tree: np.ndarray, row: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
    """Change one leaf in each of the given trees and the nodes above it."""
    node = leaf + tree.shape[1] // 2
    tree[row, node] = value
    while len(node) and node[0] > 1:  # the leaves are all at the same depth
        node = node >> 1
        tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])


class PieceCache(dict):
    """Recently used pieces and their ids, in two generations of bounded size.

    When the young generation is full it becomes the old one, whose pieces
    return as they are used again.
    """

    def __init__(self, fixed: dict[str, bytes]) -> None:
        self.fixed = fixed
        self.old = fixed

    def __missing__(self, piece: str) -> bytes:
        self[piece] = found = self.old[piece]
        return found

    def renew(self) -> None:
        if len(self) > CACHE_PIECES:
            self.old = self | self.fixed
            self.clear()


class BytePairEncoder:
    """Encodes and decodes with a vocabulary file of byte-level BPE (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()
                         if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in letters.items():
            self.byte_ids[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(order, 0)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.pieces = regex.compile(PIECES)
        specials = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        self.known = PieceCache({t: i.to_bytes(4, "little") for t, i in self.special.items()})

    def _leaves(self, ids: np.ndarray, row: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Leaf values of the pairs at ``left`` and ``right``: ``NO_PAIR`` if they do not merge."""
        a, b = ids[row, left], ids[row, right]
        keys = np.where((a < 0) | (b < 0), -1, a << 32 | b)
        at = np.searchsorted(self.pair_keys, keys)
        value = self.pair_ranks[at] * (ids.shape[1] - 1) + left
        return np.where(self.pair_keys[at] == keys, value, NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids (little-endian 32-bit) of pieces of at most ``width`` bytes, a power of two.

        The leaf of the pair that starts at position p holds rank * width + p,
        so the smallest value is the leftmost pair of lowest rank.
        """
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][np.arange(width) < lengths[:, None]] = self.byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)]
        place = np.arange(width + 1)
        following = np.broadcast_to(place + 1, ids.shape).copy()   # next token's position
        previous = np.broadcast_to(place - 1, ids.shape).copy()
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        every = np.arange(n)[:, None]
        tree[:, width:] = self._leaves(ids, every, place[None, :width], place[None, 1:])
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        live = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(live):
            best = tree[live, 1]
            at = best % width
            gone = following[live, at]
            after = following[live, gone]
            ids[live, at] = self.merged[best // width]
            ids[live, gone] = -1
            following[live, at] = after
            previous[live, np.minimum(after, width)] = at
            before = previous[live, at]
            # The token taken in pairs no more; the merged one pairs anew with both neighbours.
            _set_leaves(tree, live, gone, np.full(len(live), NO_PAIR))
            _set_leaves(tree, live, at, self._leaves(ids, live, at, after))
            inner = np.flatnonzero(before >= 0)
            live_inner, before = live[inner], before[inner]
            _set_leaves(tree, live_inner, before, self._leaves(ids, live_inner, before, at[inner]))
            live = live[tree[live, 1] < NO_PAIR]
        kept = ids[:, :width] >= 0
        flat = ids[:, :width][kept].astype("<u4").tobytes()
        ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: Sequence[str]) -> dict[str, bytes]:
        """Ids of each piece, worked out in groups of similar length."""
        data = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        sized: dict[int, list[int]] = {}
        for k, piece in enumerate(data):
            sized.setdefault(1 << (len(piece) - 1).bit_length(), []).append(k)
        out = {}
        for width, group in sized.items():
            step = max(1, CELLS // width)
            for k in range(0, len(group), step):
                part = group[k : k + step]
                out.update(zip([pieces[i] for i in part], self._merge([data[i] for i in part], width)))
        return out

    def _parts(self, text: str) -> list[str]:
        """The pieces of a text; a special token is a piece of its own."""
        if self.specials is None or not any(s in text for s in self.special):
            return self.pieces.findall(text)
        return [x for i, part in enumerate(self.specials.split(text))
                for x in ([part] if i % 2 else self.pieces.findall(part))]

    def encode_batch(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens in a text get their own ids."""
        out = []
        for part in blocks(texts, BATCH_CHARS):
            split = [self._parts(text) for text in texts[part]]
            self.known.renew()
            known, old = self.known, self.known.old
            found = set().union(*split)
            self.known.update(self.encode_pieces(
                [p for p in found if p not in known and p not in old]))
            for parts in split:
                data = b"".join([known[p] for p in parts])
                out.append(np.frombuffer(data, "<u4"))
        return out

    @cache
    def _token_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in one array and where each token starts in it."""
        size = max(self.bytes_of) + 1
        tokens = [self.bytes_of.get(i, b"") for i in range(size)]
        starts = np.zeros(size + 1, np.int64)
        np.cumsum([len(t) for t in tokens], out=starts[1:])
        return np.frombuffer(b"".join(tokens), np.uint8), starts

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        data, starts = self._token_bytes()
        ids = ids.astype(np.int64)
        sizes = starts[ids + 1] - starts[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[ids] - (ends - sizes), sizes)
        return data[at].tobytes().decode("utf-8", "replace")


@cache
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, loaded once per process."""
    return BytePairEncoder(path)


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def library_encoding(path: str) -> tiktoken.Encoding:
    """The same vocabulary in the tiktoken library, for jobs that only need ids or counts."""
    own = encoder(path)
    ranks = {token: i for i, token in own.bytes_of.items() if i not in own.special.values()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens=own.special)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of each text and the text ``decoded`` from them.

    A null text counts as empty and has no ids.  Results leave a task in small
    blocks, so its memory does not depend on the batch size.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(path)
        for batch in batches:
            texts = list(batch["text"].fillna(""))
            for part in blocks(texts, BATCH_CHARS):
                ids = own.encode_batch(texts[part])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "ids": [i.view(np.int32) for i in ids],
                                    "decoded": [own.decode(i) for i in ids]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        encode, "doc_id long, ids array<int>, decoded string")
