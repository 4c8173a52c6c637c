"""Credential formats, and stages over tables whose extra columns have awkward names.

All credentials here are made up: drawn at random in published formats.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import contamination, repeated_spans, secret_scan, simhash
from fleetpulse.llm.credential_formats import PUBLISHED_FORMATS, draw_credentials
from fleetpulse.llm.format_automaton import FormatAutomaton

PROSE = (
    "Straightforward international communication characteristics notwithstanding www.example.com/products/"
    "overview.html and 192.168.100.200 or 2024-03-17T10:20:30 with misunderstandings. "
)


@pytest.fixture(scope="module")
def learned(spark):
    docs = spark.createDataFrame([(i, PROSE) for i in range(20)], "doc_id long, text string")
    return secret_scan.learn_formats(secret_scan.sample_tokens(docs))


@pytest.mark.parametrize("name", PUBLISHED_FORMATS)
def test_unseen_credentials_are_found_whole(learned, name):
    unseen = draw_credentials(name, 200, seed=5)
    found = [secret_scan.secret_spans(f"key {x}. Next", learned) for x in unseen]
    assert sum(s == [("format", 4, 4 + len(x))] for s, x in zip(found, unseen)) >= 190


def test_ordinary_tokens_are_no_credentials(learned):
    assert secret_scan.secret_spans(PROSE, learned) == []
    assert secret_scan.secret_spans(" ".join(c * 40 for c in "=-/+xZ._"), learned) == []


def test_credential_in_a_path_is_found(learned):
    (token,) = draw_credentials("gitlab_token", 1, seed=8)
    text = f"https://example.com/hooks/{token}/run"
    assert [text[a:b] for _, a, b in secret_scan.secret_spans(text, learned)] == [token]


def test_automaton_keeps_lengths_and_loops():
    fixed = FormatAutomaton(["k-" + "0123456789"[i % 10] * 8 for i in range(500)])
    assert fixed.accepts("k-12345678") and not fixed.accepts("k-1234567") and not fixed.accepts("k-123456789")
    assert not FormatAutomaton([]).accepts("") and not FormatAutomaton([]).accepts("a")


def test_stages_keep_columns_of_any_name(spark):
    passage = "One of these long sentences stands in two documents, word for word, so that only the first one keeps it here. "
    names = ["a.b", "runs", "first_seen_in", "n_removed", "cut", "leaks", "clean", "_masked", "component_id", "fp", "hash"]
    docs = spark.createDataFrame(
        [(1, passage * 2 + "First end."), (2, "Another start here. " + passage * 2), (3, None)], "doc_id long, text string"
    ).select("doc_id", "text", *[F.lit(n).alias(n) for n in names])
    benchmark = spark.createDataFrame([(1, "none of these words occur anywhere")], "item_id long, text string")
    stages = {
        "near duplicates": simhash.keep_one_per_group(docs),
        "benchmark": contamination.drop_contaminated(docs, benchmark),
        "secrets": secret_scan.redact_secrets(docs),
        "repeats": repeated_spans.remove_repeats(docs),
    }
    for stage, result in stages.items():
        assert result.columns[: len(docs.columns)] == docs.columns, stage
        rows = result.collect()
        assert len(rows) == 3, stage
        assert all(r[2 : 2 + len(names)] == tuple(names) for r in rows), stage
    assert result.columns[-2:] == ["_n_removed", "_first_seen_in"]
    assert {r.doc_id: r["_n_removed"] > 0 for r in rows} == {1: True, 2: True, 3: False}
