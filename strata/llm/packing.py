"""Packing of documents into training sequences of several context sizes.

Windows come in tiers (1024, 512, 256 and 128 tokens).  The longest remaining
piece opens a window of the smallest tier that holds it, and shorter pieces,
longest first, fill the gap; the last gap takes the start of a piece, whose
rest waits for another window.  So every window is full but for one at the end
of each partition.  Windows of the smaller tiers share slots of the largest
size, and a training step takes the same number of slots each time, so steps
hold equally many tokens whatever the mix of tiers.

Each partition packs its own documents while it streams through them: nothing
is shuffled, and a lost partition is packed again to the same result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm.bpe import library_encoding

TIERS = (1024, 512, 256, 128)
STEP_SLOTS = 64
PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "step_id"]
PIECE_TYPES = ", ".join(f"{name} long" for name in PIECE_COLUMNS)

Piece = tuple[int | None, np.ndarray, int, int]   # doc_id, all its ids, start, length


class Packer:
    """Fills windows from a pool of pieces kept by length."""

    def __init__(self, tiers: tuple[int, ...], first_id: int):
        self.tiers = sorted(tiers)
        self.window = self.tiers[-1]
        self.pool: list[list[Piece]] = [[] for _ in range(self.window + 1)]
        self.lengths = 0                      # bit n is set if the pool has a piece of length n
        self.waiting = 0                      # tokens in the pool
        self.first_id = first_id
        self.sequences = self.slots = 0
        self.shared = {tier: (0, 0) for tier in self.tiers}   # slot and room left in it
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Whole windows of a document become sequences at once; the rest waits in the pool."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._place([(doc_id, ids, start, self.window)], self.window)
        if whole < len(ids):
            self._wait((doc_id, ids, whole, len(ids) - whole))

    def _wait(self, piece: Piece) -> None:
        self.pool[piece[3]].append(piece)
        self.lengths |= 1 << piece[3]
        self.waiting += piece[3]

    def _take(self, most: int) -> Piece | None:
        """The longest waiting piece of at most ``most`` tokens."""
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        piece = self.pool[length].pop()
        if not self.pool[length]:
            self.lengths ^= 1 << length
        self.waiting -= length
        return piece

    def fill(self, keep: int) -> None:
        """Build full windows while more than ``keep`` tokens wait."""
        while self.waiting > max(keep, self.tiers[0] - 1):
            first = self._take(self.window)
            tier = next(t for t in self.tiers if t >= first[3])
            if self.waiting + first[3] < tier:      # too little left: a smaller, full window
                tier = max(t for t in self.tiers if t <= self.waiting + first[3])
            if first[3] > tier:
                self._wait((*first[:2], first[2] + tier, first[3] - tier))
                first = (*first[:3], tier)
            pieces, gap = [first], tier - first[3]
            while gap:
                piece = self._take(gap)
                if piece is None:                   # all are longer: cut one
                    doc_id, ids, start, length = self._take(self.window)
                    self._wait((doc_id, ids, start + gap, length - gap))
                    piece = (doc_id, ids, start, gap)
                pieces.append(piece)
                gap -= piece[3]
            self._place(pieces, tier)

    def finish(self) -> None:
        """Everything that waits; the last sequence may be short of a full window."""
        self.fill(0)
        last = []
        while piece := self._take(self.window):
            last.append(piece)
        if last:
            self._place(last, self.window)

    def _place(self, pieces: list[Piece], tier: int) -> None:
        slot, room = self.shared[tier]
        if not room:
            slot, room = self.slots, self.window
            self.slots += 1
        self.shared[tier] = slot, room - tier
        offset = 0
        for doc_id, ids, start, length in pieces:
            self.rows.append((doc_id, start, length, zlib.crc32(ids[start : start + length].tobytes()), len(ids),
                              self.first_id + self.sequences, offset, self.first_id + slot // STEP_SLOTS))
            offset += length
        self.sequences += 1

    def drain(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=PIECE_COLUMNS).astype({"doc_id": "Int64"})


def pack(docs: DataFrame, vocabulary: str, tiers: tuple[int, ...] = TIERS, end_id: int = 0) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence and a training step.

    A document's tokens are its text's ids and ``end_id``; a null text counts
    as empty and still has the end.  Repeated rows are packed each on its own.
    ``tiers`` are powers of two.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = library_encoding(vocabulary)
        packer = Packer(tiers, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoding.encode_to_numpy(text, allowed_special="all") if text else end[:0]
                packer.add(None if pd.isna(doc_id) else int(doc_id), np.concatenate((ids.astype("<u4"), end)))
                if len(packer.rows) > 20_000:
                    yield packer.drain()
            packer.fill(64 * packer.window)
            yield packer.drain()
        packer.finish()
        yield packer.drain()

    return docs.select("doc_id", "text").mapInPandas(fill, PIECE_TYPES)
