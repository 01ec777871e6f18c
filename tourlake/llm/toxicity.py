"""Toxicity by non-negative positive-unlabelled learning.

The classifier sees confirmed toxic texts and unlabelled ones, never
"clean" labels. The risk of calling a clean text toxic is estimated as the
risk on unlabelled texts less the share that toxic ones have in it (the class
prior), and kept from falling below zero, which would be overfitting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm.frames import stored, texts

_WORD = re.compile(r"[^\W\d_]{2,}")


def words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class Classifier:
    """A linear model on the presence of words."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        found = sorted(words(text) & self.weights.keys())
        return float(_sigmoid(np.float64(self.bias + sum(self.weights[w] for w in found))))


def fit(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], features: int, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Weights and bias from the feature numbers present in each toxic and each unlabelled text.

    Full-batch Adam on the non-negative risk estimator with logistic loss.
    """
    rows = [*toxic, *unlabelled]
    at = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    positive = np.arange(len(rows)) < len(toxic)
    theta, m, v = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    theta[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        score = theta[-1] + np.bincount(row, theta[at], len(rows))
        called_clean, called_toxic = _sigmoid(-score), _sigmoid(score)
        # Gradients of the logistic losses in the scores.
        as_toxic = np.where(positive, -called_clean * prior / len(toxic), 0)
        as_clean = called_toxic * np.where(positive, -prior / len(toxic), 1 / len(unlabelled))
        loss = np.logaddexp(0, score)
        clean_risk = loss[~positive].mean() - prior * loss[positive].mean()
        slope = as_toxic + as_clean if clean_risk >= 0 else as_toxic
        gradient = np.append(np.bincount(at, slope[row], features) + decay * prior * theta[:-1], slope.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(words(t.as_py())) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])


def _sampled(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows of distinct ids at most, drawn by a hash of the id.

    The share of all 64-bit hashes that is drawn is exact, so it does not
    fall to nothing in a table of any size.
    """
    drawn = (limit << 64) // max(rows.count(), 1) - (1 << 63)
    return rows if drawn >= 1 << 63 else rows.where(F.xxhash64("doc_id") < drawn)


def train(
    docs: DataFrame, labels: DataFrame, usable: Column, max_toxic: int = 5_000, max_unlabelled: int = 15_000, vocabulary: int = 2_000
) -> Classifier:
    """Fit a classifier on documents whose ``doc_id`` satisfies ``usable``.

    ``labels`` has ``doc_id`` and ``toxic`` (1: confirmed). At most about
    ``max_toxic`` confirmed and ``max_unlabelled`` other documents are used;
    the class prior comes from all usable labels. Words are features if they
    are far more or less common in toxic texts than in unlabelled ones.
    Without confirmed examples, as in an empty table, every score is 0.
    Repeated rows count as one example each.
    """
    marked = labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = marked.agg(F.avg("toxic")).first()[0] or 0.0
    if known == 0:
        return Classifier({}, -40.0)
    prior = min(max(known, 1e-4), 0.5)
    toxic = _sampled(marked.where("toxic = 1").select("doc_id"), max_toxic).withColumn("toxic", F.lit(1))
    others = _sampled(docs.where(usable).select("doc_id").distinct(), max_unlabelled).withColumn("toxic", F.lit(0))
    chosen = F.broadcast(others.union(toxic).limit(2 * (max_toxic + max_unlabelled)))
    sample = texts(docs).join(chosen, "doc_id").select("toxic", "text")
    sample = stored(sample.mapInArrow(_word_rows, "toxic int, words array<string>"), "toxicity-sample")

    n = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_others = n.get(1, 0), n.get(0, 0)
    if not n_toxic:
        return Classifier({}, -40.0)
    if not n_others:
        raise RuntimeError("no document was drawn as an unlabelled example")
    seen = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        (F.sum("toxic") / n_toxic).alias("p"), (F.sum(1 - F.col("toxic")) / n_others).alias("q"), F.sum("toxic").alias("n")
    )
    pooled = (F.col("p") * n_toxic + F.col("q") * n_others) / (n_toxic + n_others)
    deviation = F.abs(F.col("p") - F.col("q")) / F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_others) + 1e-12)
    telling = seen.where((F.col("n") >= 3) & (deviation >= 4)).orderBy(deviation.desc(), "word").limit(vocabulary)
    number = {row["word"]: i for i, row in enumerate(telling.collect())}
    if not number:
        return Classifier({}, float(np.log(prior / (1 - prior))))

    listed = sample.select("toxic", F.array_intersect("words", F.array(*map(F.lit, number))).alias("words"))
    found: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for row in listed.toLocalIterator():
        found[row["toxic"]].append(np.array([number[w] for w in row["words"]], np.int64))
    weights, bias = fit(found[1], found[0], len(number), prior)
    return Classifier({w: float(weights[i]) for w, i in number.items()}, bias)


def _scores(batches: Iterator[pa.RecordBatch], classifier: Classifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array([classifier.score(t.as_py()) for t in batch.column("text")], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])


def toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every row.

    Whole texts are scored. Null and empty texts get the score of a text
    without any telling word.
    """
    scored = texts(docs).mapInArrow(partial(_scores, classifier=classifier), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
