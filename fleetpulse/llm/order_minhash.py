"""Document fingerprints that follow the order of the text (Order MinHash).

Every run of ``SHINGLE`` words is numbered by how often it occurred before, so a
repeat is a new item. For each of ``SKETCHES`` hash functions the two items of smallest
hash are selected, put back into text order and hashed as a pair. Two texts agree in a
component if they share both items in the same order, so the share of equal components
falls with the edit distance, also where the words only changed places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE = 2  # words
SKETCHES = 64  # components of 16 bits each
_BLOCK = 4096
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_FACTORS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(SKETCHES)], np.uint64)[:, None]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _occurrences(items: np.ndarray) -> np.ndarray:
    """How often each item occurred before its position."""
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(first, len(items)))
    counts = np.empty(len(items), np.uint64)
    counts[order] = np.arange(len(items)) - np.repeat(first, sizes)
    return counts


def fingerprint(text: bytes) -> bytes:
    """The fingerprint of a UTF-8 text. One without words is all zeros."""
    words = text.split()
    if not words:
        return bytes(2 * SKETCHES)
    digest = xxhash.xxh64_intdigest
    seen = {w: digest(w) for w in set(words)}
    keys = np.array([seen[w] for w in words], np.uint64)
    items = _mixed(keys[: max(1, len(keys) - SHINGLE + 1)])
    for shift in range(1, min(SHINGLE, len(keys))):
        items = _mixed(items + keys[shift : shift + len(items)])
    numbered = _mixed(items + _occurrences(items) * _FACTORS[0])

    # The two smallest per hash function, carried from block to block.
    row = np.arange(SKETCHES)
    values = np.full((SKETCHES, 0), 0, np.uint64)
    places = np.zeros((SKETCHES, 0), np.int64)
    for at in range(0, len(numbered), _BLOCK):
        hashes = numbered[at : at + _BLOCK] * _FACTORS
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX
        for _ in range(min(2, hashes.shape[1])):
            least = hashes.argmin(axis=1)
            values = np.column_stack([values, hashes[row, least]])
            places = np.column_stack([places, least + at])
            hashes[row, least] = np.uint64(0xFFFFFFFFFFFFFFFF)
        best = values.argsort(axis=1, kind="stable")[:, :2]
        values, places = np.take_along_axis(values, best, 1), np.take_along_axis(places, best, 1)
    places.sort(axis=1)
    pair = _mixed(items[places[:, 0]])
    pair = _mixed(pair + items[places[:, -1]])
    return (pair >> np.uint64(48)).astype("<u2").tobytes()


@F.pandas_udf(T.StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: fingerprint((t or "").encode()).hex()).astype(object)


def fingerprint_of(text: Column | str) -> Column:
    """The fingerprint of each whole text, in hexadecimal.

    Equal texts have equal fingerprints; a null text counts as empty.
    """
    return _fingerprints(text)


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    def parts(prints: pd.Series) -> np.ndarray:
        return np.frombuffer(bytes.fromhex("".join(prints)), "<u2").reshape(-1, SKETCHES)

    known = (a.notna() & b.notna()).to_numpy()
    out = np.full(len(a), np.nan)
    if known.any():
        out[known] = (parts(a[known]) == parts(b[known])).mean(axis=1)
    return pd.Series(out).astype("Float64").mask(~known)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal components of two fingerprints, 0 to 1; null if one is null."""
    return _likeness(a, b)
