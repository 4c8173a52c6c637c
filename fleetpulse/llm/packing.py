"""Pack tokenized documents into as few fixed-length sequences as possible.

Only piece lengths matter for packing, so the corpus is reduced to a histogram
of at most ``SEQUENCE`` counts. From it a plan is made: patterns of lengths that
share a sequence, each with the number of times it is used. Exact fills come
first. The complement of a length is looked up among single lengths, pair sums and triple
sums that are still available. What remains is packed best-fit, longest first.

Pieces then find their place by their rank among the pieces of equal length.
Each tokenizing task numbers its own pieces and the numbers are shifted by the
counts of earlier tasks, so no piece is ever sorted or gathered.

A null text counts as empty and becomes one piece holding only the end token.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.shared import save_shared

SEQUENCE = 1024
END_TOKEN = 2
BROADCAST_ROWS = 2_000_000  # of three numbers each

# How this vocabulary splits text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a byte-level vocabulary; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def make_encoder(ranks: bytes):
    """An encoder that gives the same ids as the vocabulary's JSON tokenizer, but faster."""
    import tiktoken

    merges = {base64.b64decode(k): int(v) for k, v in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)


def cut(n: int, sequence: int = SEQUENCE) -> list[int]:
    """Start positions of the pieces of ``n`` tokens; only the first may be short."""
    return [0, *range(n % sequence or sequence, n, sequence)]


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    sequence: int = SEQUENCE,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece, with its task and its number among that task's equal lengths."""
    share = docs.sparkSession.sparkContext.broadcast
    ranks = share(read_ranks(tokenizer_dir))
    slow = share(read_ranks(tokenizer_dir, "byte_bpe_50k.json"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder(ranks.value)

        def encode(value: str) -> list[int]:
            try:
                return encoder.encode(value, allowed_special="all")
            except ValueError:  # the fast one gives up on very long runs of white space
                from tokenizers import Tokenizer

                return Tokenizer.from_buffer(slow.value).encode(value, add_special_tokens=False).ids

        task = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows, all_ids = [], []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(value.as_py() or ""), END_TOKEN], "<u4")
                starts = cut(len(ids), sequence)
                for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    own = ids[start:end]
                    n = end - start
                    rows.append((doc, i, start, n, zlib.crc32(own.tobytes()), task, seen[n]))
                    seen[n] += 1
                    if with_ids:
                        all_ids.append(own.astype(np.int32))
            columns = list(zip(*rows)) or [()] * len(names)
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            if with_ids:
                arrays.append(pa.array(all_ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names + ["ids"] * with_ids)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, schema + ", ids array<int>" * with_ids)


def _exact_fill(gap: int, counts: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first."""
    if counts[gap]:
        return (gap,)
    have = np.flatnonzero(counts[:gap])[::-1]
    sums_to = counts[gap - have] > (have * 2 == gap)  # the same length twice needs two
    if sums_to.any():
        a = int(have[sums_to.argmax()])
        return a, gap - a
    for a in have[have * 3 >= gap]:
        counts[a] -= 1
        rest = gap - int(a)
        others = have[have < rest]
        sums_to = (counts[others] > 0) & (counts[rest - others] > (others * 2 == rest))
        counts[a] += 1
        if sums_to.any():
            b = int(others[sums_to.argmax()])
            return int(a), b, rest - b
    return None


def plan_patterns(lengths: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[Counter, int]]:
    """Patterns of lengths that share a sequence, with how often each is used.

    The work depends on the number of different lengths, not on the counts.
    """
    counts = np.zeros(sequence + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    plan: list[tuple[Counter, int]] = []
    left: dict[int, int] = {}
    for length in range(sequence, 0, -1):
        while counts[length]:
            counts[length] -= 1
            fill = _exact_fill(sequence - length, counts) if length < sequence else ()
            counts[length] += 1
            if fill is None:
                left[length] = int(counts[length])
                counts[length] = 0
                break
            pattern = Counter([length, *fill])
            times = min(int(counts[x]) // k for x, k in pattern.items())
            for x, k in pattern.items():
                counts[x] -= k * times
            plan.append((pattern, times))
    # Best fit: bins of one pattern are treated together, by the room they have.
    rooms: dict[int, list[tuple[Counter, int]]] = {}
    for length, n in left.items():
        while n:
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                each = sequence // length
                new = [(each, n // each), (n % each, 1)]
                made = [(Counter({length: k}), times) for k, times in new if k and times]
                n = 0
            else:
                pattern, times = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room]
                used = min(times, n)
                made = [(pattern + Counter({length: 1}), used), (pattern, times - used)]
                n -= used
            for pattern, times in made:
                if times:
                    room = sequence - sum(x * k for x, k in pattern.items())
                    rooms.setdefault(room, []).append((pattern, times))
    return plan + [bins for same in rooms.values() for bins in same]


def place_pieces(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; expects a stored table."""
    counts = save_shared(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    plan = plan_patterns(
        {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()},
        sequence,
    )
    # One slot per pattern and length: which ranks it takes and where they go.
    slots, used, first_sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for length, k in sorted(pattern.items(), reverse=True):
            slots.append((length, used[length], k, first_sequence, offset))
            used[length] += k * times
            offset += length * k
        first_sequence += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        key = lambda a, b: (a << 48) + b
        at = np.searchsorted(key(table[:, 0], table[:, 1]), key(length, rank), side="right") - 1
        _, first, k, first_sequence, offset = table[at].T
        return pd.DataFrame({
            "sequence_id": first_sequence + (rank - first) // k,
            "offset": offset + (rank - first) % k * length,
        })

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    if counts.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)
    ranked = pieces.join(before, ["length", "task"])
    placed = ranked.withColumn("_slot", slot("length", F.col("nth") + F.col("before")))
    return placed.select(
        *[c for c in pieces.columns if c not in ("task", "nth")], "_slot.sequence_id", "_slot.offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE, with_ids: bool = True
) -> DataFrame:
    """Tokenize and pack ``docs``: one row per piece with its ids and its place."""
    pieces = tokenized_pieces(docs, tokenizer_dir, sequence, with_ids)
    return place_pieces(save_shared(pieces, "pieces"), sequence)


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document goes in the packed training sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, with_ids=False)
