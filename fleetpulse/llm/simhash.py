"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit position of the 64-bit shingle hashes: the
majority over all shingles of the text. Documents whose fingerprints differ
in at most two bits are linked, and linked documents form a group.

To find close fingerprints without comparing all of them, each is cut into 32
segments of two bits and mapped to the 32 bit counts. The Manhattan distance of
two such points never exceeds the number of differing bits, so close
fingerprints lie at distance 0, 1 or 2 on the grid of points. Each fingerprint is
therefore entered at its own point and at the neighbours one step away; two
close ones meet in a cell, where the exact bit distance decides. Two-bit segments
keep cells nearly free of strangers: of random fingerprints, a pair
in 2e10 shares a cell. Wider segments would need fewer entries but leave
candidates that grow with the square of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.shared import connected_components, own_columns, save_shared

SHINGLE_WORDS = 3
MAX_BITS = 2  # the grid search below is exact up to this distance
HASH_SEED = 42
_BLOCK = 1 << 16
_LOW_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text as an unsigned integer.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle;
    one without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))  # each one past the space
    starts = [0, *ends]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _BLOCK):
        spans = zip(starts[at:], ends[at : at + _BLOCK])
        hashes = np.array([digest(joined[s : e - 1], HASH_SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(doc_id, fp)`` of every row; a null text counts as one without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() or b"" for x in batch.column(1).cast(pa.binary()))
            fps = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).cast("string"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _grid_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each fingerprint: its own (step 0) and those one step away.

    Step ``2 * segment + 1`` raises the segment's count, ``+ 2`` lowers it.
    """
    one = np.uint64(1)
    for batch in batches:
        ids = batch.column(0).to_numpy()
        fps = batch.column(1).to_numpy().view(np.uint64)
        points = (fps & _LOW_BITS) + ((fps >> one) & _LOW_BITS)
        for step in range(65):
            if step == 0:
                cells, rows = points, np.arange(len(points))
            else:
                at = np.uint64((step - 1) // 2 * 2)
                counts = (points >> at) & np.uint64(3)
                rows = np.flatnonzero(counts < 2 if step % 2 else counts > 0)
                move = one << at
                cells = points[rows] + move if step % 2 else points[rows] - move
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cells.view(np.int64)),
                    pa.array(np.full(len(rows), step, np.int8)),
                    pa.array(ids[rows]),
                    pa.array(fps[rows].view(np.int64)),
                ],
                names=["cell", "step", "id", "fp"],
            )


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose distinct fingerprints differ in <= 2 bits.

    ``prints`` holds one ``(id, fp)`` per fingerprint. A pair can meet in
    several cells; the conditions on the steps admit exactly one of them.
    """
    grid = prints.select("id", "fp").mapInArrow(
        _grid_entries, "cell long, step tinyint, id long, fp long"
    )
    a, b = grid.alias("a"), grid.alias("b")
    segment = "(({0}.step - 1) div 2)"
    once = (
        f"a.step = 0 or (b.step > 0 and a.step != b.step"
        f" and {segment.format('a')} <= {segment.format('b')})"
    )
    met = (
        (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.id") < F.col("b.id"))
        & F.expr(f"bit_count(a.fp ^ b.fp) <= {MAX_BITS}")
        & F.expr(once)
    )
    # The grid is some 50 times its input, so its size estimate is far too low for a broadcast.
    return a.hint("merge").join(b, met).selectExpr("a.id a", "b.id b")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(doc_id, fp, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are merged before the search, so a text that fills a third of
    the corpus costs one entry. Rows without an id get no component.
    """
    prints = save_shared(fingerprints(docs, id_col, text, shingle_words), "fingerprints")
    groups = prints.filter("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("id"))
    groups = save_shared(groups, "fingerprint-groups")
    linked = connected_components(close_pairs(groups))
    groups = groups.join(linked, F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fp", "left").select(
        "doc_id", "fp", F.expr("if(doc_id is null, null, component_id)").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one of smallest id.

    If that id has several rows, one of them stays. Rows without an id stay.
    """
    found = near_duplicate_groups(docs, shingle_words=shingle_words)
    found = save_shared(found, "near-duplicates")
    others = found.filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(own_columns(docs))
    # Only ids that occur on several rows need their rows compared.
    counts = found.filter("doc_id = component_id").groupBy("doc_id").count()
    repeated = counts.filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    one_each = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(own_columns(docs)).unionByName(one_each)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
