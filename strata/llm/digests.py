"""Document fingerprints: quartile digests of hashed byte triplets.

Every three consecutive bytes of a text fall into one of 256 buckets.  The
digest holds, for each bucket, in which quartile of all bucket counts its own
count lies (two bits), after one byte for the logarithm of the text's length.
Similar texts have similar counts, so their digests differ in few buckets, and
the difference of two digests has an upper bound, which turns it into a
likeness between 0 and 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import MIX_A, blocks, offsets

BUCKETS = 256
DIGEST_BYTES = 1 + BUCKETS // 4
LENGTH_WEIGHT = 12
# Two quartile codes differ by 0 to 3; opposite ends count double.
STEP_COST = np.array([0, 1, 2, 6])
# Unrelated texts of one language differ by about this share of the largest difference.
MAX_DIFFERENCE = BUCKETS * 1.5


def digests(texts: list[str]) -> np.ndarray:
    """A row of ``DIGEST_BYTES`` bytes per text; texts under three bytes have no triplets."""
    out = np.zeros((len(texts), DIGEST_BYTES), np.uint8)
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    for part in blocks(encoded):
        group = encoded[part]
        data = np.frombuffer(b"".join(group), np.uint8).astype(np.uint32)
        bounds = offsets([len(t) for t in group])
        counts = np.zeros((len(group), BUCKETS), np.int64)
        if len(data) > 2:
            triplets = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            bucket = (triplets * np.uint32(int(MIX_A) >> 32 | 1)) >> np.uint32(24)
            for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                if end - start > 2:
                    counts[k] = np.bincount(bucket[start : end - 2], minlength=BUCKETS)
        ranked = np.sort(counts, axis=1)
        quartiles = ranked[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2).astype(np.uint8)
        out[part, 0] = np.round(np.log2(np.diff(bounds) + 1) * 8).astype(np.uint8)
        four = codes.reshape(len(group), -1, 4)
        out[part, 1:] = four[..., 0] << 6 | four[..., 1] << 4 | four[..., 2] << 2 | four[..., 3]
    return out


def _codes(found: np.ndarray) -> np.ndarray:
    packed = found[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3
    return packed.reshape(len(found), -1).astype(np.int64)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling to 0 as quartiles and lengths differ."""
    steps = STEP_COST[np.abs(_codes(left) - _codes(right))].sum(axis=1)
    # The first eighths of a doubling of the length are free: edits change lengths a little.
    lengths = np.maximum(np.abs(left[:, 0].astype(np.int64) - right[:, 0]) - 1, 0)
    return 1 - np.minimum((steps + LENGTH_WEIGHT * lengths) / MAX_DIFFERENCE, 1)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` with the hexadecimal digest of each text in ``fingerprint``; null counts as empty."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([d.tobytes().hex() for d in digests(list(texts.fillna("")))], dtype=object)

    return docs.withColumn("fingerprint", fingerprint("text"))
