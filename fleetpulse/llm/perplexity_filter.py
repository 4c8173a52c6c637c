"""Quality by perplexity under a modified Kneser-Ney model of trusted text.

The model predicts each character of a word from up to ``ORDER - 1`` before it. Its counts are Spark
tables, sharded by n-gram: each order is joined with the totals of its
contexts and with the probabilities of the next lower order. The finished table has a row for each
different n-gram within words, so it grows far slower than the text. Tasks hold all of it and
score whole texts without a shuffle.

Every trusted document teaches. The documents are dealt into two halves by id, with a model for each, and
are judged by the model of the other half. So no document vouches for itself.

A document is kept if its perplexity does not exceed its language's threshold: a high quantile of
all trusted documents, widened by ``MARGIN``. Languages
without such documents use the quantile over all of them. A null text or one without words has no
perplexity and is not kept. Without any trusted text there is no model, and every document is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.shared import save_shared
from fleetpulse.session import run_together

ORDER = 5
CHARACTERS = 5_000  # an unseen character is one of so many
QUANTILE = 0.995
MARGIN = 1.15
IDS_SENT = 2_000_000  # up to so many trusted ids go to every task; beyond that, texts are shuffled by id
SPACE = r"[\x20\x09-\x0D]+"


def word_counts(texts: DataFrame, *keys: str) -> DataFrame:
    """``(word, n)`` over all of ``texts (text)``, for each value of ``keys``."""
    words = texts.select(*keys, F.explode(F.split("text", SPACE)).alias("word"))
    return words.filter("word != ''").groupBy(*keys, "word").agg(F.count("*").alias("n"))


def ngram_counts(words: DataFrame, order: int = ORDER) -> DataFrame:
    """``(gram, n)`` for every n-gram up to ``order`` that ends on a predicted character of ``words (word, n)``.

    A word is read as ``\\x02word\\x03``. N-grams of the full order and those from a
    word's start have plain counts. All others have the number of
    different characters before them, as Kneser-Ney smoothing asks.
    """
    words = words.select(F.concat(F.lit("\x02"), "word", F.lit("\x03")).alias("word"), "n")
    ends = F.explode(F.sequence(F.lit(2), F.length("word"))).alias("end")
    sizes = F.explode(F.sequence(F.lit(1), F.least("end", F.lit(order)))).alias("size")
    grams = words.select("word", "n", ends).select("word", "n", "end", sizes)
    plain = grams.select(F.expr("substring(word, end - size + 1, size)").alias("gram"), "n")
    plain = save_shared(plain.groupBy("gram").agg(F.sum("n").alias("n")), "ngrams")
    counted = (F.length("gram") == order) | F.col("gram").startswith("\x02")
    before = plain.filter(F.length("gram") > 1).select(F.expr("substring(gram, 2)").alias("gram"))
    return plain.filter(counted).union(before.groupBy("gram").agg(F.count("*").alias("n")))


def _discounts(counts: DataFrame) -> dict[int, list[float]]:
    """Discounts for counts of 1, 2 and more, by order."""
    few = counts.filter("n <= 4").groupBy(F.length("gram").alias("size"), "n").count().collect()
    seen = {(r["size"], r.n): r["count"] for r in few}
    found = {}
    for size in range(1, ORDER + 1):
        n = [seen.get((size, k), 0) + 1 for k in (1, 2, 3, 4)]  # 1 more keeps tiny samples defined
        y = n[0] / (n[0] + 2 * n[1])
        found[size] = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)]
    return found


class KneserNey:
    """Log probabilities of seen n-grams and log weights for backing off from contexts."""

    def __init__(self, grams: dict[str, float], contexts: dict[str, float]):
        self.grams, self.contexts = grams, contexts

    def word(self, word: str) -> float:
        """Log probability of a word's characters and its end."""
        grams, contexts, total = self.grams, self.contexts, 0.0
        word = f"\x02{word}\x03"
        for end in range(2, len(word) + 1):
            gram = word[max(0, end - ORDER) : end]
            while gram not in grams:
                total += contexts.get(gram[:-1], 0.0)
                gram = gram[1:]
                if not gram:
                    total -= math.log(CHARACTERS)
                    break
            else:
                total += grams[gram]
        return total


def train_kneser_ney(texts: DataFrame) -> KneserNey:
    """Interpolated modified Kneser-Ney smoothing over ``texts (text)``."""
    return train_on_words(word_counts(texts))


def train_on_words(words: DataFrame) -> KneserNey:
    """As ``train_kneser_ney``, from the ``word_counts`` of the texts."""
    counts = save_shared(ngram_counts(words), "kneser-ney")
    cut = _discounts(counts)
    context = F.expr("substring(gram, 1, length(gram) - 1)")
    lower = None
    grams, contexts = {}, {}
    for size in range(1, ORDER + 1):
        own = counts.filter(F.length("gram") == size).withColumn("context", context)
        taken = F.element_at(F.array(*map(F.lit, cut[size])), F.least("n", F.lit(3)).cast("int"))
        own = own.withColumn("taken", taken)
        totals = own.groupBy("context").agg(
            F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("spare")
        )
        joined = own.join(totals, "context")
        if lower is None:
            below = F.lit(1 / CHARACTERS)
        else:
            rest = lower.select(F.col("gram").alias("rest"), F.col("p").alias("below"))
            joined = joined.withColumn("rest", F.expr("substring(gram, 2)")).join(rest, "rest")
            below = F.col("below")
        p = (F.col("n") - F.col("taken")) / F.col("total") + F.col("spare") * below
        lower = save_shared(joined.select("gram", p.alias("p")), "kneser-ney")
        for known, found in ((grams, lower), (contexts, totals.select("context", "spare"))):
            keys, values = found.toArrow().columns
            known.update(zip(keys.to_pylist(), np.log(values.to_numpy()).tolist()))
    return KneserNey(grams, contexts)


def perplexities(docs: DataFrame, models: list[KneserNey]) -> DataFrame:
    """``(doc_id, lang, half, perplexity)`` per character of every row of ``docs``, by ``models[half]``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class Known(dict):
            def __init__(self, model: KneserNey):
                self.model = model

            def __missing__(self, word: str) -> float:
                if len(self) > 300_000:
                    self.clear()
                self[word] = found = self.model.word(word)
                return found

        known = [Known(model) for model in shared.value]
        for batch in batches:
            found = []
            for half, text in zip(batch.column(2).to_pylist(), batch.column(3)):
                words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space
                words = [w.decode() for w in words]
                size = sum(map(len, words)) + len(words)
                total = sum(map(known[half].__getitem__, words))
                found.append(math.exp(min(-total / size, 700)) if words else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.float64())], ["doc_id", "lang", "half", "perplexity"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "half", "text")
    return rows.mapInArrow(run, "doc_id long, lang string, half int, perplexity double")


def judge_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(doc_id, lang, perplexity, threshold, kept)`` of every row of ``docs``.

    ``trusted (doc_id)`` names the documents that set the standard.
    """
    trusted = trusted.select("doc_id").filter("doc_id is not null").distinct()
    docs = docs.withColumn("half", F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(2)).cast("int"))
    sent = F.broadcast(trusted) if trusted.count() <= IDS_SENT else trusted
    words = save_shared(word_counts(docs.join(sent, "doc_id", "left_semi"), "half"), "trusted-words")
    halves = [words.filter(F.col("half") == half) for half in (0, 1)]
    taught = [half for half in (0, 1) if not halves[half].isEmpty()]
    if not taught:
        return docs.select(
            F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.lit(None).cast("double").alias("perplexity"),
            F.lit(None).cast("double").alias("threshold"), F.lit(True).alias("kept"),
        )
    models = run_together(docs.sparkSession, *[partial(train_on_words, halves[half]) for half in taught])
    # The other half judges. A single model judges all, and only documents it has not seen set the threshold.
    scored = save_shared(perplexities(docs, models[::-1] if len(models) == 2 else models * 2), "perplexities")
    unseen = scored.join(trusted, "doc_id", "left_semi")
    if len(models) == 1:
        unseen = unseen.filter(F.col("half") != taught[0])
    high = (F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN).alias("threshold")
    by_language = unseen.groupBy("lang").agg(high).filter("threshold is not null")
    overall = unseen.agg(high).first()[0]
    return scored.join(by_language, "lang", "left").select(
        "doc_id",
        "lang",
        "perplexity",
        F.coalesce("threshold", F.lit(overall).cast("double"), F.lit(np.inf)).alias("threshold"),
    ).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, with well-labelled ones as trusted text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge_perplexity(docs, labels.filter("quality = 1"))
