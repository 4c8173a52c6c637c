"""Find and collapse stretches of text that repeat with a fixed period.

A run is a stretch of words in which every word equals the one ``period`` words
later, at least two periods long, and which cannot be extended. Boilerplate loops,
stuck generators and repeated menu lines show up as runs.

Periods are searched by octave, from 1 word to half the text. For the periods of
an octave the text is cut into overlapping tiles whose spacing is the shortest
match stretch a run can have, so every run passes through a tile's centre. Two
Z-functions per tile, one ahead of the centre and one back from it, give the length
of the match for every period at once. Most tiles hold no repeat and are ruled out by
rolling hashes beforehand. A long run leaves a fragment in each tile it crosses; the
fragments are shuffled by document and period and stitched together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_LENGTH = 12  # words of the shortest run
_BASE = np.uint64(0x9E3779B97F4A7C15)


def z_function(s: list[int]) -> list[int]:
    """For each position, how far the sequence from there on equals its beginning."""
    n = len(s)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = 0
        if i < right:
            k = z[i - left]
            if k < right - i:  # ends inside the part already compared
                z[i] = k
                continue
            k = right - i
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _tile(words: np.ndarray, centre: int, reach: int, periods: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(period, first, last)`` of the match around a centre, cut at ``reach`` words.

    A period is left out if the repeated block is itself a repetition of a shorter one.
    """
    longest = periods[-1]
    ahead = z_function(words[centre : centre + reach + longest].tolist())
    start, stop = max(0, centre - reach), min(len(words), centre + longest)
    before = words[start:centre][::-1].tolist()
    back = z_function([*before, -1, *words[start:stop][::-1].tolist()])
    shorter = 1
    for p in periods:
        while shorter < p and shorter + ahead[shorter] < p:
            shorter += 1
        if shorter < p and p % shorter == 0:
            continue
        after = min(ahead[p], reach)
        first = back[len(before) + 1 + stop - centre - p] if before else 0
        if first + after >= reach:
            yield p, centre - first, centre + after


class _BlockHashes:
    """Hashes of blocks of words, comparable between any two places of a text."""

    def __init__(self, words: np.ndarray) -> None:
        self._n = len(words)
        keys = (words.astype(np.uint64) + np.uint64(1)) * _BASE
        keys ^= keys >> np.uint64(29)
        self._powers = np.full(self._n + 1, _BASE)
        self._powers[0] = 1
        np.multiply.accumulate(self._powers, out=self._powers)
        self._sums = np.zeros(self._n + 1, np.uint64)
        np.cumsum(keys * self._powers[:-1], out=self._sums[1:])

    def repeats(self, at: np.ndarray, size: int, period: np.ndarray) -> np.ndarray:
        """Whether blocks of ``size`` words probably equal those a period later."""
        fits = (at >= 0) & (at + period + size <= self._n)
        at, period = np.where(fits, at, 0), np.where(fits, period, 0)
        here = (self._sums[at + size] - self._sums[at]) * self._powers[period]
        return fits & (here == self._sums[at + period + size] - self._sums[at + period])


def run_fragments(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(period, first, last)``: words first to last-1 equal those a period later."""
    n, low, hashes = len(words), 1, None
    padded = np.concatenate([[-2], words, np.full(n + 2, -1)]).astype(words.dtype)
    while 2 * low <= n:
        # The shortest match stretch of a run with a period of this octave.
        step = min(max(MIN_LENGTH - p, p) for p in range(low, min(2 * low, low + MIN_LENGTH)))
        if step == low:
            tiles = padded[1 : 1 + n // low * low + low].reshape(-1, low)
            rows, offsets = np.nonzero(tiles[1:] == tiles[:-1, :1])
        else:
            centres = np.arange(0, n - low, step)
            ahead = padded[1 + low + centres[:, None] + np.arange(low)]
            rows, offsets = np.nonzero(ahead == words[centres, None])
        at, periods = rows * step, offsets + low
        # A neighbour of the centre must match as well; that leaves few candidates.
        later = at + periods
        near = (padded[at + 2] == padded[later + 2]) | (padded[at] == padded[later])
        if near.any():
            at, periods = at[near], periods[near]
            hashes = hashes or _BlockHashes(words)
            half = step // 2
            likely = hashes.repeats(at, step - half, periods) | hashes.repeats(at - half, half, periods)
            found = defaultdict(list)
            for centre, p in zip(at[likely].tolist(), periods[likely].tolist()):
                found[centre].append(p)
            for centre, candidates in found.items():
                yield from _tile(words, centre, step, candidates)
        low *= 2


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = (text or b"").split()
            if len(words) < MIN_LENGTH:
                continue
            ids: dict[bytes, int] = {}
            numbered = np.array([ids.setdefault(w, len(ids)) for w in words], np.int32)
            found = np.array(list(run_fragments(numbered)), np.int64).reshape(-1, 3)
            if len(found):
                keys = [pa.array(np.full(len(found), k, np.int64)) for k in (a, b)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *map(pa.array, found.T.copy())], names=["a", "b", "period", "first", "last"]
                )


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            words = (text or b"").split()
            keep = np.ones(len(words), bool)
            for run in runs:
                keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
            texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
        columns = [batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` per row of ``docs (doc_id, text)``.

    ``runs`` holds ``start``, ``period`` and ``length`` in words, by start and period.
    ``collapsed`` is the text with one period left of each run, its words joined by one
    space. Words are separated by ASCII white space; a null text has none. Rows may
    repeat or lack an id; other columns of ``docs`` are ignored.
    """
    # Rows are told apart by id and text, as ids may repeat.
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).select(
        F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", F.lit(0), "doc_id").alias("b"),
        "doc_id", "text",
    )
    pieces = rows.select("a", "b", "text").mapInArrow(
        _fragments, "a long, b long, period long, first long, last long"
    )
    in_order = Window.partitionBy("a", "b", "period").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("first") > reached)).cast("int")
    run = F.struct(
        F.min("first").alias("start"), "period",
        (F.max("last") - F.min("first") + F.col("period")).alias("length"),
    )
    runs = (
        pieces.withColumn("begins", begins)
        .withColumn("nth", F.sum("begins").over(in_order))
        .groupBy("a", "b", "period", "nth").agg(run.alias("run"))
        .filter(F.col("run.length") >= F.greatest(F.lit(MIN_LENGTH), 2 * F.col("period")))
        .groupBy("a", "b").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    )
    none = F.array().cast("array<struct<start:long,period:long,length:long>>")
    joined = rows.join(runs, ["a", "b"], "left").select(
        F.col("doc_id").cast("long"), "text", F.coalesce("runs", none).alias("runs")
    )
    schema = "doc_id long, runs array<struct<start:long,period:long,length:long>>, collapsed binary"
    return joined.mapInArrow(_collapse, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every document, with digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    best = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    line = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(line, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
