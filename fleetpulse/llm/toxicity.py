"""Toxicity scores of whole texts by a recurrent network over word windows.

Texts are cut into overlapping windows of ``WINDOW`` words, all of which are scored; the
highest one decides. Labels hold for documents, not for windows, so training
alternates: the network picks the most toxic-looking window of each labelled
document and learns from that.

The network is trained on at most ``SAMPLE_PER_LABEL`` documents of each label, none longer than
``SAMPLE_CHARS`` characters. Scoring covers every row. A null or empty text
gets the score of an empty window, and repeated rows get equal scores. With labels of one
kind only, every score is their share of toxic documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.recurrent import Adam, GatedNetwork, word_features

WINDOW, STRIDE = 32, 16
SAMPLE_PER_LABEL = 1_500
SAMPLE_CHARS = 20_000
ROUNDS, STEPS, BATCH = 4, 50, 128
THRESHOLD = 0.3
_WORD = re.compile(r"\w+")
_MAX_WORDS = 200_000  # distinct words whose inputs a task keeps
_CHUNK = 2048  # windows scored together


def cut_windows(ids: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text's word ids, padded with 0; one if it is empty."""
    count = max(0, -(-(len(ids) - WINDOW) // STRIDE)) + 1
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int32)
    padded[: len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


class Scorer:
    """Document scores from a network and a scale fitted on documents it did not learn from."""

    def __init__(self, network: GatedNetwork, scale: tuple[float, float] = (1.0, 0.0)):
        self.network, self.scale = network, scale
        self._ids: dict[str, int] = {}
        self._inputs = network.inputs([])

    def __getstate__(self):
        return self.network, self.scale

    def __setstate__(self, state):
        self.__init__(*state)

    def windows(self, texts: list[str]) -> list[np.ndarray]:
        """Windows of every text; new words get their inputs computed together."""
        if len(self._ids) > _MAX_WORDS:
            self._ids, self._inputs = {}, self._inputs[:1]
        ids, found = self._ids, []
        for text in texts:
            words = _WORD.findall(text.lower())
            found.append(np.array([ids.setdefault(w, len(ids) + 1) for w in words], np.int32))
        new = islice(ids, len(self._inputs) - 1, None)  # words in the order they came
        if features := [word_features(w) for w in new]:
            more = self.network.inputs(features)
            self._inputs = np.concatenate([self._inputs, more[1:]])
        return [cut_windows(f) for f in found]

    def window_logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [
            self.network.logits(windows[i : i + _CHUNK], self._inputs)
            for i in range(0, len(windows), _CHUNK)
        ]
        return np.concatenate(parts)

    def logits(self, texts: list[str]) -> np.ndarray:
        """The highest window logit of every text."""
        if not texts:
            return np.empty(0)
        windows = self.windows(texts)
        sizes = np.array([len(w) for w in windows])
        return np.maximum.reduceat(
            self.window_logits(np.concatenate(windows)), np.cumsum(sizes) - sizes
        )

    def scores(self, texts: list[str]) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-(a * self.logits(texts).astype(float) + b)))


def _fit_scale(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic fit of labels to logits by Newton steps, held near (1, 0)."""
    x = np.stack([logits, np.ones_like(logits)], axis=1).astype(float)
    prior, ridge = np.array([1.0, 0.0]), np.diag([0.05, 0.01])
    fit = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + ridge @ (fit - prior)
        bend = (x.T * (weight * p * (1 - p))) @ x + ridge
        fit = fit - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return max(float(fit[0]), 0.05), float(fit[1])


def train_scorer(
    texts: list[str], toxic: np.ndarray, toxic_share: float, check_every: int = 5
) -> Scorer:
    """Train on most documents and fit the scale on every ``check_every``-th one.

    ``toxic_share`` is the share of toxic documents where scores will be used.
    """
    texts, toxic = list(texts), np.asarray(toxic, np.float32)
    check = np.arange(len(texts)) % check_every == 0
    network = GatedNetwork()
    scorer = Scorer(network)
    words = sorted({w for t in texts for w in _WORD.findall(t.lower())})
    ids = {w: i + 1 for i, w in enumerate(words)}
    features = [word_features(w) for w in words]
    own = [cut_windows(np.array([ids[w] for w in _WORD.findall(t.lower())], np.int32)) for t in texts]
    learn = np.flatnonzero(~check)
    windows = np.concatenate([own[i] for i in learn])
    sizes = np.array([len(own[i]) for i in learn])
    starts = np.cumsum(sizes) - sizes
    rng, adam = np.random.default_rng(3), Adam(network.p, rate=0.01)
    groups = [np.flatnonzero(toxic[learn] == label) for label in (0, 1)]
    chosen = None
    for _ in range(ROUNDS):
        for _ in range(STEPS):
            docs = np.concatenate([rng.choice(g, BATCH // 2) for g in groups])
            # Before the network knows anything, any window stands for its document.
            at = rng.integers(0, sizes[docs]) if chosen is None else chosen[docs]
            if chosen is not None:  # clean documents teach by all their windows
                clean = (toxic[learn[docs]] == 0) & (rng.random(len(docs)) < 0.5)
                at = np.where(clean, rng.integers(0, sizes[docs]), at)
            batch = windows[starts[docs] + at]
            used, local = np.unique(batch, return_inverse=True)
            skip = int(used[0] == 0)  # padding keeps the id 0
            local = local.reshape(batch.shape).astype(np.int32) + (1 - skip)
            adam.step(network.gradients(local, [features[w - 1] for w in used[skip:]], toxic[learn[docs]]))
            network.p["table"] *= 0.999
        scorer._inputs = network.inputs(features)
        found = scorer.window_logits(windows)
        chosen = np.array([found[s : s + n].argmax() for s, n in zip(starts, sizes)])
    at = np.flatnonzero(check)
    best = np.array([scorer.window_logits(own[i]).max() for i in at])
    share = np.clip(toxic[at].mean(), 0.01, 0.99)
    weight = np.where(toxic[at] == 1, toxic_share / share, (1 - toxic_share) / (1 - share))
    return Scorer(network, _fit_scale(best, toxic[at], weight))


def fit_toxicity(labelled: DataFrame) -> Scorer | float:
    """Train on a bounded sample of ``(doc_id, text, toxic)``.

    Returns the share of toxic rows instead if only one label occurs.
    """
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = {k: n for k, n in counts.items() if k in (0, 1)}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    if len(counts) < 2:
        return share
    short = labelled.filter(F.length("text") <= SAMPLE_CHARS)
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    rows = []
    for label in (0, 1):
        ids = short.filter(F.col("toxic") == label).select("doc_id").orderBy(*order)
        chosen = short.join(F.broadcast(ids.limit(SAMPLE_PER_LABEL)), "doc_id", "left_semi")
        rows += chosen.select("doc_id", "text", "toxic").limit(2 * SAMPLE_PER_LABEL).collect()
    rows.sort(key=lambda r: (r.toxic, r.doc_id))
    if len({r.toxic for r in rows}) < 2:
        return share
    return train_scorer([r.text for r in rows], np.array([r.toxic for r in rows]), share)


def score_toxicity(
    docs: DataFrame, scorer: Scorer | float, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    if isinstance(scorer, float):
        return rows.select("doc_id", F.lit(scorer).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            scores = [shared.value.scores(texts[i : i + 500]) for i in range(0, len(texts), 500)]
            scores = np.concatenate([np.empty(0), *scores])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double")


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels are kept for evaluation."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labels outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    scorer = fit_toxicity(docs.join(labels.filter(~in_held_out_fold()), "doc_id"))
    return score_toxicity(docs, scorer).select(
        "doc_id",
        in_held_out_fold().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
