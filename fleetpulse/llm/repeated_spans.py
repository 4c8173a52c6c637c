"""Remove passages that repeat across or within documents.

Texts are cut into sentences, and sentences of ``MIN_WORDS`` words or more into parts. A part
ends after words chosen by their hash, so a passage is cut alike wherever it
stands, also if it begins or ends inside a sentence. Runs of consecutive parts are hashed. Of a run that occurs more than once the
first occurrence, by document id and position, stays; parts covered by any later
one are removed. From every part the shortest run of ``MIN_WORDS`` words is taken in both
directions, so a repeated passage is covered up to its last part however long it is.

Only hashes are shuffled to find repeats; a passage found in a third of all documents is
reduced to its first place before the join, and the join can split it.

Rows with the same id count as one document and are cut alike. Rows without an
id, null texts and texts of few words stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.shared import free_name, own_columns, save_shared

MIN_WORDS = 20
PART_WORDS = 16  # one word in so many ends a part
_BREAK = re.compile(r"[.!?]\s+|\n\s*")
_WORD = re.compile(r"\s*\S+\s*")


def sentences(text: str) -> list[str]:
    """The text cut after each sentence and line; joined, they give it back."""
    cuts = [0, *(m.end() for m in _BREAK.finditer(text))]
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)]) if a < b]


def text_parts(text: str) -> list[str]:
    """Sentences, long ones in parts of at most ``MIN_WORDS`` words; joined, they give the text back."""
    parts = []
    for sentence in sentences(text):
        words = _WORD.findall(sentence)
        if len(words) < MIN_WORDS:
            parts.append(sentence)
            continue
        start = 0
        for end, word in enumerate(words, 1):
            if end - start == MIN_WORDS or end == len(words) or xxhash.xxh32_intdigest(word.strip()) % PART_WORDS == 0:
                parts.append("".join(words[start:end]))
                start = end
    return parts


def span_runs(text: str) -> Iterator[tuple[int, int, int]]:
    """``(hash, first, last)`` of the runs of parts to compare."""
    words = [p.split() for p in text_parts(text)]
    counts = [len(w) for w in words]
    if sum(counts) < MIN_WORDS:
        return
    keys = b"".join(xxhash.xxh64_digest(" ".join(w)) for w in words)
    total = np.concatenate([[0], np.cumsum(counts)])
    n, first = len(words), np.arange(len(words))
    # Shortest run from each part on, and shortest run up to each part.
    ahead = np.stack([first, np.searchsorted(total, total[:-1] + MIN_WORDS) - 1], axis=1)
    back = np.stack([np.searchsorted(total, total[1:] - MIN_WORDS, side="right") - 1, first], axis=1)
    runs = np.concatenate([ahead[ahead[:, 1] < n], back[back[:, 0] >= 0]])
    for a, b in np.unique(runs, axis=0).tolist():
        yield xxhash.xxh64_intdigest(keys[8 * a : 8 * b + 8]) - (1 << 63), a, b


def hashed_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, first, last, hash)`` of every run of every document with an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "first", "last", "hash"]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = [
                    (doc, first, last, key)
                    for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    for key, first, last in span_runs(text)
                ]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names
                )

    rows = docs.filter("doc_id is not null and text is not null")
    return rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, first int, last int, hash long"
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per document with later occurrences: their ``runs`` and where they occur first."""
    spans = save_shared(hashed_spans(docs), "sentence-spans")
    place = F.struct("doc_id", "first")
    repeated = (
        spans.groupBy("hash")
        .agg(F.min(place).alias("origin"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("hash", "origin")
    )
    later = spans.join(repeated, "hash").filter(place != F.col("origin"))
    return later.groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "last")).alias("runs"),
        F.collect_set("origin.doc_id").alias("first_seen_in"),
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``.

    Adds ``n_removed`` (sentences and parts of long ones) and ``first_seen_in`` (ids of the documents that
    keep the passages). Where ``docs`` has columns of these names, they stay and the new ones begin with
    an underscore.
    """
    runs, seen, gone = (free_name(docs, c) for c in ("runs", "first_seen_in", "n_removed"))
    new = free_name(docs, "cut")

    @F.pandas_udf("text string, n_removed int")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        def one(text: str | None, ranges) -> tuple[str | None, int]:
            if text is None or ranges is None:
                return None, 0
            parts = text_parts(text)
            cut_off = np.zeros(len(parts), bool)
            for r in ranges:
                cut_off[r["first"] : r["last"] + 1] = True
            return "".join(p for p, c in zip(parts, cut_off) if not c), int(cut_off.sum())

        return pd.DataFrame(map(one, texts, places), columns=["text", "n_removed"])

    found = repeated_runs(docs).withColumnsRenamed({"runs": runs, "first_seen_in": seen})
    hit = F.col(runs).isNotNull()
    joined = docs.join(found, "doc_id", "left").withColumn(new, cut(F.when(hit, F.col("text")), runs))
    columns = {"text": F.when(hit, F.col(f"{new}.text")).otherwise(F.col("text"))}
    return joined.select(
        *[columns.get(c, own).alias(c) for c, own in zip(docs.columns, own_columns(docs))],
        F.coalesce(f"{new}.n_removed", F.lit(0)).alias(gone),
        F.coalesce(seen, F.array().cast("array<bigint>")).alias(seen),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeats(docs.select("doc_id", "text"))
