"""Credentials in texts: fixed patterns, and formats learned from labelled credentials.

Three patterns find credentials by their context or prefix: ``assign`` (a value given to
a password-like name), ``access`` (cloud access keys) and ``hex`` (long
hexadecimal runs). Probabilistic automata learn further formats: one for each format that a
service publishes, from examples drawn in that format, and one for each pattern, from its matches in a
sample of the corpus. They score every other token of ``SHORTEST`` characters or more. One that is
as likely as a known credential, and far likelier so than as ordinary text, is reported as ``format``.

A null text counts as empty. Spans are code point offsets, end exclusive. Each
row is judged by itself, so repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.credential_formats import PUBLISHED_FORMATS, draw_credentials
from fleetpulse.llm.format_automaton import FormatAutomaton, OrdinaryText
from fleetpulse.llm.shared import free_name, own_columns, save_shared

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "format")
# kind -> pattern, group that holds the secret, its least length
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
_COMPILED = {k: (re.compile(p, re.ASCII), group, least) for k, (p, group, least) in PATTERNS.items()}
# Runs of a single class never hide a longer match, so short ones can be skipped at once.
_COMPILED["hex"] = (re.compile(r"[0-9a-f]{16,}"), 0, 16)
SHORTEST = 12  # characters
_TOKEN = re.compile(rf"[A-Za-z0-9+/_.-]{{{SHORTEST},}}={{0,2}}")

SAMPLE_DOCUMENTS = 50_000  # documents searched for labelled credentials, at most about
SAMPLE_CREDENTIALS = 2_000  # labelled credentials per format, at most
SAMPLE_ORDINARY = 20_000  # tokens that teach ordinary text, at most
LONGEST_EXAMPLE = 200  # longer tokens of the corpus teach nothing
ODDS = 10.0  # a credential is at least 2^ODDS times likelier by its format than as ordinary text

SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def base_matches(text: str) -> Iterator[tuple[str, re.Match, int]]:
    """Matches of the fixed patterns: kind, match and the group of the secret."""
    for kind, (pattern, group, least) in _COMPILED.items():
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield kind, match, group


def tokens_outside(text: str, spans: list[tuple[int, int]]) -> Iterator[re.Match]:
    """Tokens that overlap none of ``spans``."""
    spans, i = sorted(spans), 0
    for m in _TOKEN.finditer(text):
        while i < len(spans) and spans[i][1] <= m.start():
            i += 1
        if i == len(spans) or spans[i][0] >= m.end():
            yield m


@dataclass
class LearnedFormats:
    """Automata by format, and what ordinary text looks like."""

    automata: dict[str, FormatAutomaton]
    ordinary: OrdinaryText

    def is_credential(self, token: str) -> bool:
        return any(
            a.accepts(token) and a.score(token) >= self.ordinary.score(token) + ODDS
            for a in self.automata.values()
        )

    def find(self, token: str) -> Iterator[tuple[int, int]]:
        """Credentials in a token: all of it, all but closing dots, or parts between slashes."""
        for size in sorted({len(token), len(token.rstrip("."))}, reverse=True):
            if size >= SHORTEST and self.is_credential(token[:size]):
                yield 0, size
                return
        if "/" in token:
            for m in re.finditer(r"[^/]+", token.rstrip(".")):
                if len(m[0]) >= SHORTEST and self.is_credential(m[0]):
                    yield m.span()


def secret_spans(text: str, formats: LearnedFormats | None) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` by start, then in the order of ``KINDS``."""
    spans = [(kind, m.start(), m.end()) for kind, m, _ in base_matches(text)]
    if formats:
        for m in tokens_outside(text, [x[1:] for x in spans]):
            spans += [("format", m.start() + a, m.start() + b) for a, b in formats.find(m[0])]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def sample_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Different ``(kind, value)`` of a sample of ``docs``: credentials that the patterns find, and other tokens.

    The sample takes about ``SAMPLE_DOCUMENTS`` documents by a hash of the text. Tokens that
    are no credentials have the kind ``ordinary``.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    hit = F.pmod(F.xxhash64(text), F.lit(1 << 62)) < F.lit(share * (1 << 62))

    def tokens(value: str) -> Iterator[tuple[str, str]]:
        spans = []
        for kind, m, group in base_matches(value):
            spans.append(m.span())
            yield kind, m[group]
        for m in tokens_outside(value, spans):
            yield "ordinary", m[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (value.as_py() or "" for value in batch.column(0))
            found = {x for value in texts for x in tokens(value) if len(x[1]) <= LONGEST_EXAMPLE}
            kinds, values = zip(*sorted(found)) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(values, pa.string())], ["kind", "value"]
            )

    found = docs.filter(hit).select(text).mapInArrow(run, "kind string, value string")
    return save_shared(found.distinct(), "token-sample")


@cache
def published_automata() -> dict[str, FormatAutomaton]:
    return {name: FormatAutomaton(draw_credentials(name, SAMPLE_CREDENTIALS)) for name in PUBLISHED_FORMATS}


def learn_formats(tokens: DataFrame) -> LearnedFormats:
    """Automata of the published formats and of each kind of credential in ``tokens (kind, value)``."""

    def some(kind: str, most: int) -> list[str]:
        chosen = tokens.filter(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value")
        return [r.value for r in chosen.limit(most).collect()]

    examples = {kind: some(kind, SAMPLE_CREDENTIALS) for kind in BASE_KINDS}
    found = {kind: FormatAutomaton(values) for kind, values in examples.items() if values}
    return LearnedFormats(published_automata() | found, OrdinaryText(some("ordinary", SAMPLE_ORDINARY)))


def find_secrets(
    docs: DataFrame, formats: LearnedFormats | None, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "", formats)]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, _SPANS_ARROW)], ["doc_id", "spans"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``.

    All rows and columns stay; ``n_chars`` follows the new text where it changes.
    """
    formats = learn_formats(sample_tokens(docs))

    @F.pandas_udf("string")
    def masked(texts):
        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            out, at = [], 0
            for _, start, end in secret_spans(text, formats):
                if start >= at:
                    out += [text[at:start], mask]
                at = max(at, end)
            return "".join(out) + text[at:] if out else text

        return texts.map(clean)

    clean = free_name(docs, "clean")
    new = docs.withColumn(clean, masked("text"))
    columns = {"text": F.col(clean)}
    if "n_chars" in docs.columns:
        changed = ~F.col("text").eqNullSafe(F.col(clean))
        length = F.char_length(clean).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(changed, length).otherwise(F.col("n_chars"))
    return new.select([columns.get(c, own).alias(c) for c, own in zip(docs.columns, own_columns(docs))])


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(docs, learn_formats(sample_tokens(docs)))

    def joined(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
