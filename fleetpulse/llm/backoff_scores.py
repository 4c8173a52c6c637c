"""Stupid-backoff language-model scores of every document.

A word scores ``count(n-gram) / count(context)`` with up to ``ORDER - 1`` words before it as the
context. Where the n-gram has no count, the context is cut by a word at a cost of ``BACKOFF``;
without context, the word's share of all words counts. Counts cover the whole corpus.

Every n-gram occurs at least in the document that is scored, so a text of garbled words vouches for itself.
``mean_log_score_elsewhere`` therefore leaves out the document's own occurrences. A word that no
other document has backs off once more, from a count of one.

N-grams of all orders are counted by hashes of ``HASH_BITS`` bits. Every bit takes room in the
shuffle; with these, one n-gram in seven million shares its hash among 10 billion different ones. Documents are taken in
blocks of about ``BLOCK_WORDS`` words. Each block sends its different n-grams, with their counts,
to shards by range of hash. A shard adds up what all blocks sent and answers each with totals
in the same order, so that neither a vocabulary nor a model is ever held in one place, and
a frequent n-gram costs one entry a block.

Words are lower-cased runs of letters, digits and underscores. A document without any, or a null
text, has ``n_words`` 0 and null scores. Each of several rows with the same id gets its own score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.shared import save_shared

ORDER = 3  # two at least
BACKOFF = 0.4
BLOCK_WORDS = 1_500_000
SHARDS = 256  # at least; more where a shard would get over SHARD_WORDS words
SHARD_WORDS = 1_000_000
HASH_BITS = 56
START = xxhash.xxh64_intdigest("")  # stands before the first word
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"\w+")


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed, with bytes of the same weight together."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    out = pa.BufferOutputStream()
    with pa.CompressedOutputStream(out, "zstd") as packed:
        packed.write(planes.tobytes())
    return out.getvalue().to_pybytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(packed), "zstd").read(), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def word_blocks(docs: DataFrame) -> DataFrame:
    """Documents as hashed words, many to a block: ``(block, n_words, docs, sizes, words, places)``.

    ``words`` are a block's different words and ``places`` says which stands where.
    Every document begins with ``START``, which ``sizes`` includes, and is in one block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class Known(dict):
            def __missing__(self, word: str) -> int:
                if len(self) > 500_000:
                    self.clear()
                self[word] = found = xxhash.xxh64_intdigest(word)
                return found

        known, task, made, held = Known(), TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        parts: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            words, places, n = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")  # small numbers for frequent words take less room
            rank = np.empty(len(words), np.uint32)
            rank[order] = np.arange(len(words))
            return pa.RecordBatch.from_arrays([
                pa.array([(task << 32) + made], pa.int64()),
                pa.array([held - len(ids)], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([list(map(len, parts))], pa.list_(pa.int32())),
                pa.array([_pack(words[order])], pa.binary()),
                pa.array([_pack(rank[places])], pa.binary()),
            ], ["block", "n_words", "docs", "sizes", "words", "places"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = _WORD.findall((text.as_py() or "").lower())
                ids.append(doc)
                parts.append(np.array([START, *map(known.__getitem__, found)], np.uint64))
                held += len(parts[-1])
                if held >= BLOCK_WORDS:
                    yield flush()
                    ids, parts, held, made = [], [], 0, made + 1
        if ids:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "block long, n_words long, docs array<long>, sizes array<int>, words binary, places binary"
    )


def _grams(words: bytes, places: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each place, a row per order, and whether they fit the document."""
    single = _unpack(words, np.uint64)[_unpack(places, np.uint32)]
    before = np.arange(len(single)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = np.zeros((ORDER, len(single)), np.uint64)
    grams[0] = single
    for k in range(1, ORDER):
        grams[k, 1:] = grams[k - 1, :-1] * _MIX + single[1:]
    return grams >> np.uint64(64 - HASH_BITS), before >= np.arange(ORDER)[:, None]


def _log_scores(counts: np.ndarray, fits: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Log score of the word at each place by the counts of the n-grams that end there."""
    scores = np.log(np.where(counts[0] > 0, counts[0], BACKOFF) / np.maximum(total, 1))
    for k in range(1, ORDER):
        scores += np.log(BACKOFF) * fits[k]
        seen = np.flatnonzero(counts[k])
        scores[seen] = np.log(counts[k, seen] / counts[k - 1, seen - 1])
    return scores


def score_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score, mean_log_score_elsewhere)`` of every row of ``docs``."""
    blocks = save_shared(word_blocks(docs), "word-blocks")
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    shards = max(SHARDS, -(-total // SHARD_WORDS))
    edges = np.array([(i << HASH_BITS) // shards for i in range(1, shards)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, words, places in zip(*(c.to_pylist() for c in batch.columns)):
                grams, fits = _grams(words, places, np.array(sizes))
                grams, n = np.unique(grams[fits], return_counts=True)
                cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
                rows = [
                    (shard, block, _pack(np.diff(grams[a:b], prepend=np.uint64(0))), _pack(n[a:b].astype(np.uint32)))
                    for shard, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    if a < b
                ]
                kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "block", "steps", "n"]
                )

    def count(asked: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpack(x, np.uint64)) for x in asked["steps"].to_pylist()]
        n = np.concatenate([_unpack(x, np.uint32) for x in asked["n"].to_pylist()])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, n).astype(np.int64)[which]
        answers = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
        return pa.table({
            "block": asked["block"], "shard": asked["shard"], "totals": pa.array(map(_pack, answers), pa.binary())
        })

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        sizes = np.array(block["sizes"][0].as_py())
        grams, fits = _grams(block["words"][0].as_py(), block["places"][0].as_py(), sizes)
        totals = [_unpack(x, np.int64) for x in answers.sort_by("shard")["totals"].to_pylist()]
        # Equal n-grams stand together once sorted, and in the order of their documents.
        part = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        flat, parts = grams[fits], np.broadcast_to(part, fits.shape)[fits]
        order = np.argsort(flat, kind="stable")
        flat, parts = flat[order], parts[order]
        new = np.append(True, flat[1:] != flat[:-1])
        first = np.flatnonzero(new | np.append(True, parts[1:] != parts[:-1]))
        runs = np.diff(first, append=len(flat))
        corpus, own = np.empty(len(flat)), np.empty(len(flat))
        corpus[order] = np.concatenate(totals)[np.cumsum(new) - 1]
        own[order] = np.repeat(runs, runs)
        counts = np.zeros(fits.shape)
        counts[fits] = corpus
        words = fits[1]
        scores = np.bincount(part, _log_scores(counts, fits, total) * words, len(sizes))
        counts[fits] -= own
        others = np.bincount(part, _log_scores(counts, fits, total - (sizes - 1)[part]) * words, len(sizes))
        n = sizes - 1
        none = n == 0
        n_or_one = np.maximum(n, 1)
        return pa.table({
            "doc_id": pa.array(block["docs"][0].as_py(), pa.int64()),
            "n_words": pa.array(n, pa.int64()),
            "log_score": pa.array(scores, mask=none),
            "mean_log_score": pa.array(scores / n_or_one, mask=none),
            "mean_log_score_elsewhere": pa.array(others / n_or_one, mask=none),
        })

    asked = blocks.select("block", "sizes", "words", "places").mapInArrow(
        ask, "shard int, block long, steps binary, n binary"
    )
    answers = asked.groupBy("shard").applyInArrow(count, "block long, shard int, totals binary")
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            add_up,
            "doc_id long, n_words long, log_score double, mean_log_score double, mean_log_score_elsewhere double",
        )
    )


def document_backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document under the counts of the whole corpus."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
