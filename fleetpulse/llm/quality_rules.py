"""Rule-based quality filter, evaluated with Spark expressions only.

``with_text_metrics`` measures every whole text, ``compile_rules`` turns a
threshold table into one boolean projection over those measures. No user
function runs: the plan is a scan and a few projections, without a shuffle.

A word is a run of characters other than the ASCII white space
``\\x20 \\x09-\\x0D``. A null or empty text has no words and all measures 0,
so it fails the length rule. Repeated documents are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it was for on are with as be at by this from or an not "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les de des un une et à en est que qui dans pour sur pas par au du avec "
    "el los las del y que en un una por con no se para su al lo como o"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text whose ``value`` (SQL over the measures) lies in [low, high]."""

    name: str
    value: str
    low: float | None = None
    high: float | None = None


# Ratios are per word or per line; 1 stands in for an empty denominator.
BASE_RULES = (
    Rule("enough_words", "n_words", low=20),
    Rule("few_repeated_words", "100 * n_repeat_words - 30 * n_words", high=0),
)
RATIO_RULES = (
    Rule("word_length", "word_chars / greatest(n_words, 1)", low=2, high=15),
    Rule("symbols_per_word", "n_symbols / greatest(n_words, 1)", high=0.3),
    Rule("stop_words_per_word", "n_stop_words / greatest(n_words, 1)", low=0.02),
    Rule("duplicate_lines", "n_dup_lines / greatest(n_lines, 1)", high=0.5),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression that is true where every rule holds."""
    holds = F.lit(True)
    for rule in rules:
        value = F.expr(rule.value)
        if rule.low is not None:
            holds = holds & (value >= rule.low)
        if rule.high is not None:
            holds = holds & (value <= rule.high)
    return holds


def _join_runs(hashes: str, by: int) -> Column:
    """Hashes of runs of ``2 * by`` words from hashes of runs of ``by`` words."""
    n = F.size(hashes) - by
    return F.zip_with(
        F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(1 + by), n), lambda a, b: F.xxhash64(a, b)
    )


def with_text_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_m`` of measures of the whole text.

    Equal 8-word windows are found by sorting 64-bit window hashes; texts
    without a repeated window skip that sort. The intermediate arrays hold
    one entry per word of one text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_SPACE))
    out = docs.withColumn("_b", body).withColumn("_w", words).withColumn("_l", lines)
    # Hashes of 1, 2 and 4 consecutive words. Only a text that repeats a run of
    # 4 words can repeat one of 8, so most texts stop here.
    out = out.withColumn("_h", F.transform("_w", lambda w: F.xxhash64(w)))
    out = out.withColumn("_h", F.when(F.size("_h") > WINDOW, F.col("_h")))
    out = out.withColumn("_h", _join_runs("_h", 1)).withColumn("_h", _join_runs("_h", 2))
    out = out.withColumn(
        "_h", F.when(F.size(F.array_distinct("_h")) < F.size("_h"), F.col("_h"))
    )
    out = out.withColumn("_h", _join_runs("_h", 4))
    out = out.withColumn(
        "_s",
        F.when(
            F.size(F.array_distinct("_h")) < F.size("_h"),
            F.array_sort(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    # In hash order, a window is repeated if a neighbour has its hash.
    found = F.transform(
        "_s",
        lambda x, i: F.when(
            (x["h"] == F.get(F.col("_s"), i - 1)["h"])
            | (x["h"] == F.get(F.col("_s"), i + 1)["h"]),
            x["i"],
        ),
    )
    out = out.withColumn("_p", F.sort_array(F.filter(found, lambda i: i.isNotNull())))
    covered = F.aggregate(
        "_p",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")
        ),
        lambda a: a["n"],
    )
    stops = F.filter("_w", lambda w: w.isin(STOP_WORDS + [s.capitalize() for s in STOP_WORDS]))
    return out.withColumn(
        "_m",
        F.struct(
            F.size("_w").cast("long").alias("n_words"),
            F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
            (F.length("_b") - F.length(F.regexp_replace("_b", SYMBOLS, "")))
            .cast("long")
            .alias("n_symbols"),
            F.size("_l").cast("long").alias("n_lines"),
            (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size(stops).cast("long").alias("n_stop_words"),
        ),
    ).drop("_b", "_w", "_l", "_h", "_s", "_p")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict per row of ``docs``: ``base_failed`` and ``kept``."""
    measured = with_text_metrics(docs.select(id_col, text), text)
    return (
        measured.select(id_col, "_m.*")
        .withColumn("base_failed", ~compile_rules(BASE_RULES))
        .withColumn("kept", ~F.col("base_failed") & compile_rules(RATIO_RULES))
    )


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns unchanged."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_d"))
    judged = with_text_metrics(packed.withColumn("_text", F.col(f"_d.`{text}`")), "_text")
    judged = judged.select("_d", "_m.*")
    # A filter would be pushed below the measures, with all of them inlined into it.
    kept = F.when(compile_rules(BASE_RULES + RATIO_RULES), F.array("_d"))
    return judged.select(F.explode(kept).alias("_d")).select("_d.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, to filter a corpus."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
