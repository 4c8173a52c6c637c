"""Periodic runs, order-aware fingerprints and ranked search against brute force.

All texts and items here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import order_minhash, periodic_runs, ranked_search

DOCS = "doc_id long, text string, runs int, `a.b` int"


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, period, length)`` of every run, by comparing all pairs of words."""
    n, found = len(words), []
    for p in range(1, n // 2 + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            stretch = words[i : j + p]
            if j - i + p >= max(12, 2 * p) and not any(stretch[q:] == stretch[:-q] for q in range(1, p)):
                found.append((i, p, j - i + p))
            i = j + 1
    return sorted(found)


def noisy_repeats(draw: random.Random) -> str:
    """Random words over a small alphabet with blocks that repeat a few times."""
    words: list[str] = []
    while len(words) < draw.choice([5, 60, 300, 700]):
        block = [draw.choice("abcdefg"[: draw.randint(1, 7)]) for _ in range(draw.randint(1, 40))]
        copies = block * draw.randint(1, 5)
        words += copies[: draw.randint(1, len(copies))]
    return draw.choice([" ", "\n", " \t "]).join(words)


def test_runs_match_brute_force(spark):
    draw = random.Random(3)
    texts = [noisy_repeats(draw) for _ in range(120)]
    texts += [None, "", "  \n", "x " * 500, "a b " * 7, "a b c d e f " * 2, "a b c d e f " + "a b c d e", "é ß " * 9]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(3, texts[3], 1, 2), (3, texts[4], 1, 2), (None, "y " * 12, 1, 2)]
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS)).collect()
    want = []
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        gone = {i for s, p, n in runs for i in range(s + p, s + n)}
        want.append((doc, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    key = repr
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=key) == sorted(want, key=key)


def test_run_report_names_the_longest_run(spark):
    text = "p q r " * 5 + "z " + "a b " * 7 + "end"
    row = periodic_runs.run_report(spark.createDataFrame([(1, text), (2, "no repeat")], "doc_id int, text string"))
    first, second = sorted(row.collect())
    assert tuple(first)[1:6] == (2, 0, 15, 3, 5000)
    assert tuple(second)[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def slow_fingerprint(text: str) -> list[tuple[int, int]]:
    """The places of the two selected items per hash function, by sorting all items."""
    keys = [order_minhash.xxhash.xxh64_intdigest(w) for w in text.split()]
    mixed = lambda x: int(order_minhash._mixed(np.array([x], np.uint64))[0])
    full = (1 << 64) - 1
    if len(keys) < 2:
        items = [mixed(k) for k in keys]
    else:
        items = [mixed((mixed(a) + b) & full) for a, b in zip(keys, keys[1:])]
    seen, numbered = Counter(), []
    for item in items:
        numbered.append(mixed((item + seen[item] * int(order_minhash._FACTORS[0, 0])) & full))
        seen[item] += 1
    places = []
    for factor in order_minhash._FACTORS[:, 0].tolist():
        hashes = []
        for at, x in enumerate(numbered):
            x = x * factor & full
            hashes.append(((x ^ x >> 32) * int(order_minhash._MIX) & full, at))
        places.append(sorted(at for _, at in sorted(hashes)[:2]))
    return [mixed((mixed(items[p[0]]) + items[p[-1]]) & full) >> 48 for p in places]


def test_fingerprint_selects_the_smallest_items(monkeypatch):
    monkeypatch.setattr(order_minhash, "_BLOCK", 50)
    draw = random.Random(1)
    for n in (1, 2, 3, 49, 51, 52, 300):
        text = " ".join(draw.choices(["one", "two", "three", "vier", "fünf", "six"], k=n))
        got = np.frombuffer(order_minhash.fingerprint(text.encode()), "<u2").tolist()
        assert got == slow_fingerprint(text)


def test_likeness_falls_with_edits_and_reordering(spark):
    draw = random.Random(2)
    words = [f"w{draw.randint(0, 9999)}" for _ in range(600)]
    moved = words[300:] + words[:300]
    edited = words[:400] + [f"v{i}" for i in range(200)]
    texts = [" ".join(x) for x in (words, words, edited, moved, [f"u{i}" for i in range(600)])] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    prints = [r[0] for r in docs.orderBy("doc_id").select(order_minhash.fingerprint_of("text")).collect()]
    pairs = spark.createDataFrame([(i, prints[0], p) for i, p in enumerate(prints)] + [(9, None, prints[0])],
                                  "i int, a string, b string")
    near = dict(pairs.select("i", order_minhash.likeness("a", "b")).collect())
    assert near[1] == 1.0 and near[9] is None and prints[5] == prints[6]
    assert 0.2 < near[2] < 0.8 and 0.2 < near[3] < 0.8 and near[4] < 0.05


def ranked_by_hand(docs, items, top):
    def terms(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)

    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            if doc is None or not c:
                continue
            m = 75 + 25 * sum(c.values()) * n_docs // total
            score = 0
            for term in terms(text):
                if c[term]:
                    df = sum(term in other for _, other in counts)
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += w * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("block_chars", [4_000_000, 60])
def test_search_matches_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block_chars)
    draw = random.Random(5)
    vocabulary = ["the", "Über", "x2", "gear", "ärzte", "a_b", "don't", "mañana", "THE", "日本", "end"]
    def text(n):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\x00", "-"]) for _ in range(n))
    docs = [(i, text(draw.randint(0, 40))) for i in range(150)] + [(200, None), (201, ""), (None, text(9)), (7, text(5))]
    items = [(i, text(6)) for i in range(8)] + [(8, "nowhere"), (9, None), (10, "the the gear")]
    doc_rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    item_rows = spark.createDataFrame([(*i, 1) for i in [*items, items[0]]], "item_id int, text string, rank int")
    got = [tuple(r) for r in ranked_search.search(doc_rows, item_rows, top=4).collect()]
    assert sorted(got) == sorted(ranked_by_hand(docs, items, 4))


def test_search_of_empty_tables_finds_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "gear")], "doc_id long, text string")
    items = some.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.search(none, items).count() == 0
    assert ranked_search.search(some, items.limit(0)).count() == 0
