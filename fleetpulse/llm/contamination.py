"""Find documents that contain benchmark passages, also in another order.

Greedy string tiling covers a benchmark item with the longest word runs it shares with
a document, longest first and without overlap. An item counts as leaked once its
tiles cover enough of it, so swapped sentences or a changed word do not hide it.

Documents are joined with the benchmark on shared runs of ``MIN_MATCH`` words. The
benchmark side is broadcast in blocks of at most ``BLOCK_WORDS`` words, each searched
over all documents in the same pass; documents are never shuffled.

Words are lower-cased runs of letters, digits and underscores. A null or empty text leaks
nothing. Items with fewer than ``MIN_MATCH`` words cannot be told from chance and
match nothing. Repeated items or documents are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.shared import free_name, own_columns

MIN_MATCH = 5  # words
MIN_COVERAGE = 0.5  # of an item's words
BLOCK_WORDS = 1_000_000

_WORD = re.compile(r"\w+")
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` ids, each from the one before."""
    if len(ids) < length:
        return np.empty(0, np.uint64)
    total = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum(ids * _powers(_BASE, len(ids)), out=total[1:])
    return (total[length:] - total[:-length]) * _powers(_INVERSE, len(ids) - length + 1)


def tile(item: np.ndarray, text: np.ndarray, least: int = MIN_MATCH) -> int:
    """How many words of ``item`` greedy tiles of at least ``least`` words cover.

    Marked words get ids of their own, so that no later match includes them.
    """
    item, text = item.copy(), text.copy()
    marked = 0
    own = np.uint64(1)  # word ids are random 64-bit numbers; small ones are free

    def matches(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        a, b = _run_hashes(item, length), _run_hashes(text, length)
        order = np.argsort(b, kind="stable")
        at = np.searchsorted(b, a, sorter=order)
        found = np.flatnonzero(b[order[np.minimum(at, len(b) - 1)]] == a) if len(b) else at[:0]
        return found, at, order, b

    longest = min(len(item), len(text))
    while longest >= least:
        low, high = least - 1, longest  # the longest match, by bisection
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(middle)[0]) else (low, middle - 1)
        if low < least:
            break
        found, at, order, hashes = matches(low)
        free = 0
        taken: dict[int, int] = {}  # hash -> how many of its places in the text were tried
        for start in found.tolist():
            if start < free:
                continue
            run = item[start : start + low]
            key = int(at[start])
            k = key + taken.get(key, 0)
            while k < len(order) and hashes[order[k]] == hashes[order[key]]:
                to = int(order[k])
                k += 1
                if np.array_equal(text[to : to + low], run):
                    text[to : to + low] = np.arange(own, own + np.uint64(low))
                    item[start : start + low] = np.arange(own + np.uint64(low), own + np.uint64(2 * low))
                    own += np.uint64(2 * low)
                    marked += low
                    free = start + low
                    break
            taken[key] = k - key
        longest = low if free else low - 1
    return marked


class _Block:
    """Benchmark items as word ids, with an index of their ``MIN_MATCH``-word runs."""

    def __init__(self, items: list[tuple[int, list[str]]], least: int):
        self.items, self.least = items, least

    @cached_property
    def index(self):
        words = sorted({w for _, ws in self.items for w in ws})
        draw = np.random.default_rng(7).integers(1 << 40, 1 << 64, len(words), np.uint64)
        ids = dict(zip(words, draw.tolist()))
        coded = [np.array([ids[w] for w in ws], np.uint64) for _, ws in self.items]
        runs = [_run_hashes(c, self.least) for c in coded]
        owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        hashes = np.concatenate(runs) if runs else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        return ids, coded, hashes[order], owner[order]

    def leaks(self, text: str, min_coverage: float) -> Iterator[dict]:
        ids, coded, hashes, owner = self.index
        get = ids.get
        words = np.array([get(w, 0) for w in _WORD.findall(text.lower())], np.uint64)
        runs = _run_hashes(words, self.least)
        if not len(runs) or not len(hashes):
            return
        low = np.searchsorted(hashes, runs)
        seeds = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == runs)
        if not len(seeds):
            return
        # Tiles lie within shared runs: keep only those, with a 0 between them.
        inside = np.zeros(len(words) + 1, bool)
        for i in range(self.least):
            inside[seeds + i] = True
        keep = inside.copy()
        keep[1:] |= inside[:-1]
        shared = np.where(inside, np.append(words, np.uint64(0)), np.uint64(0))[keep]
        starts = np.unique(low[seeds])
        ends = np.searchsorted(hashes, hashes[starts], side="right")
        wanted = np.unique(np.concatenate([owner[s:e] for s, e in zip(starts, ends)]))
        for i in wanted.tolist():
            coverage = tile(coded[i], shared, self.least) / len(coded[i])
            if coverage >= min_coverage:
                yield {"item_id": self.items[i][0], "coverage": coverage}


def _blocks(benchmark: DataFrame, least: int) -> Iterator[_Block]:
    items, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        words = _WORD.findall((row.text or "").lower())
        if len(words) < least:
            continue
        if items and size + len(words) > BLOCK_WORDS:
            yield _Block(items, least)
            items, size = [], 0
        items.append((row.item_id, words))
        size += len(words)
    yield _Block(items, least)


def leaked_items(
    benchmark: DataFrame,
    text: str = "text",
    least: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """Column over documents: the benchmark items in ``text`` and how much is covered."""
    sc = benchmark.sparkSession.sparkContext

    def search(block: _Block) -> Column:
        shared = sc.broadcast(block)

        @F.pandas_udf("array<struct<item_id: long, coverage: double>>")
        def leaks(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: list(shared.value.leaks(t or "", min_coverage)))

        return leaks(text)

    return F.concat(*[search(block) for block in _blocks(benchmark, least)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, columns unchanged."""
    leaks = free_name(docs, "leaks")
    found = docs.withColumn(leaks, leaked_items(benchmark))
    return found.filter(F.size(leaks) == 0).select(own_columns(docs))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark passages every document holds, and whether to keep it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = docs.select("doc_id", leaked_items(benchmark).alias("leaks"))
    return found.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_distinct("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
    )
