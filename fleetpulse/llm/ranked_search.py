"""Rank all documents for a set of texts, such as benchmark items.

The terms of the items form an Aho-Corasick automaton that is sent to every task and
run over the whole documents; no index of the documents is built. Each term stands between
two spaces in the automaton, and each separator of a document becomes a space, so that only
whole terms match. A first pass counts in how many documents each term occurs. A second
pass counts each document's terms again, adds their weights to the items that hold them and
keeps the best documents of every item, so a task returns at most ``top`` rows per item.

Items are handled in blocks of about ``BLOCK_CHARS`` characters. That bounds the automaton
however many items there are.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

TOP = 20
BLOCK_CHARS = 4_000_000
# Digits, letters and everything beyond ASCII belong to terms; A-Z count as a-z.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _spaced(text: bytes | None) -> bytes:
    return b" " + (text or b"").translate(_TERMS) + b" "


class TermCounter:
    """Counts the given terms in texts."""

    def __init__(self, terms: list[bytes]) -> None:
        self._found = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self._found.add_word(f" {term.decode('utf-8', 'replace')} ", i)
        self._found.make_automaton()
        self._size = len(terms)

    def count(self, text: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
        """The number of all terms of a text, the given ones among them and their counts."""
        spaced = _spaced(text)
        hits = self._found.iter(spaced.decode("utf-8", "replace")) if self._size else ()
        found = np.fromiter((i for _, i in hits), np.int64)
        terms, counts = np.unique(found, return_counts=True)
        return len(spaced.split()), terms, counts


def _statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents per given term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        # Two more places: the documents with a term, and the terms of all documents.
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                n, found, _ = counter.count(text)
                totals[found] += 1
                totals[-2:] += (n > 0, n)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["place", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(run, "place long, n long")
    totals = np.zeros(len(terms) + 2, np.int64)
    for place, n in counted.groupBy("place").agg(F.sum("n")).collect():  # one row per term of the block
        totals[place] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _search_block(docs: DataFrame, items: dict, item_type: T.DataType, top: int) -> DataFrame:
    """The best documents of each task for ``items`` (id to term counts)."""
    ids = list(items)
    holders = defaultdict(list)
    for i, counts in enumerate(items.values()):
        for term, n in counts.items():
            holders[term] += [i] * n
    terms = sorted(holders)
    places = [np.array(holders[t]) for t in terms]
    n_docs, n_terms, in_docs = _statistics(docs, terms)
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in in_docs], np.int64
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        sizes = np.array([len(p) for p in places])
        best: list[list[tuple[int, int]]] = [[] for _ in ids]
        least = np.ones(len(ids), np.int64)  # the score that a further document needs
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n, found, tf = counter.count(text)
                if not len(found):
                    continue
                length = 75 + 25 * n * n_docs // n_terms
                parts = weights[found] * (1_000_000_000 * tf // (1000 * tf + 12 * length))
                scores = np.zeros(len(ids), np.int64)
                np.add.at(scores, np.concatenate([places[t] for t in found]), np.repeat(parts, sizes[found]))
                for i in np.flatnonzero(scores >= least).tolist():
                    entry = (int(scores[i]), -doc)
                    if len(best[i]) < top:
                        heapq.heappush(best[i], entry)
                    else:
                        heapq.heappushpop(best[i], entry)
                    if len(best[i]) == top:
                        least[i] = best[i][0][0]
        rows = [(i, -doc, score) for i, entries in enumerate(best) for score, doc in entries]
        item, doc, score = zip(*rows) if rows else ((), (), ())
        columns = [pa.array([ids[i] for i in item], to_arrow_type(item_type)),
                   pa.array(doc, pa.int64()), pa.array(score, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    schema = T.StructType([
        T.StructField("item_id", item_type), T.StructField("doc_id", T.LongType()),
        T.StructField("score", T.LongType()),
    ])
    numbered = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return numbered.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. Equal scores rank by document id; scores of 0 are left out, and so are items
    without a matching document. A null text has no terms. Documents without an id count in
    the statistics but are not ranked. A repeated item row counts once; different
    texts of one item id are searched as one.
    """
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // BLOCK_CHARS + 1
    item_type = items.schema["item_id"].dataType
    found = []
    for block in range(n_blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
        terms: dict = defaultdict(Counter)
        for item_id, text in part.toLocalIterator():
            terms[item_id].update(_spaced(bytes(text or b"")).split())
        found.append(_search_block(docs, dict(terms), item_type, top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
