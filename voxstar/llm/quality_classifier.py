"""A quality classifier that learns from heuristic labellers instead of labelled documents.

The rules of :mod:`voxstar.llm.quality_rules` serve as labellers; they overlap and err.
:mod:`voxstar.llm.weak_labels` estimates their accuracies, and the resulting probabilities are the
targets of a logistic regression over hashed byte trigrams, which also judges documents on
which the labellers are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .quality_rules import RULES, vote
from .tables import stored, text_key
from .weak_labels import posteriors

BUCKETS = 4096
#: The regression is fitted on about so many documents, drawn by a hash of their id.
FIT_DOCUMENTS = 8_000


def features(text: str | None) -> np.ndarray:
    """Shares of the hashed byte trigrams of a whole text, as square roots; all 0 under three bytes."""
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(BUCKETS, np.float32)
    mixed = (codes[:-2] * np.uint32(65536) + codes[1:-1] * np.uint32(256) + codes[2:]) * np.uint32(2654435761)
    return np.sqrt(np.bincount(mixed >> np.uint32(20), minlength=BUCKETS) / len(mixed)).astype(np.float32)


def fit(rows: np.ndarray, targets: np.ndarray, rounds: int = 400, rate: float = 0.05, penalty: float = 1e-5) -> np.ndarray:
    """Weights and intercept (last) of a logistic regression on probabilities, by Adam over all rows."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights, mean, square = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    for step in range(1, rounds + 1):
        slope = rows.T @ (1 / (1 + np.exp(-(rows @ weights))) - targets) / max(1, len(rows)) + penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def _fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, targets = [], []
    for batch in batches:
        rows += [features(text.as_py()) for text in batch.column(0)]
        targets += batch.column(1).to_pylist()
    weights = fit(np.array(rows, np.float32).reshape(-1, BUCKETS), np.array(targets, np.float32))
    yield pa.RecordBatch.from_arrays([pa.array([weights.tolist()], pa.list_(pa.float32()))], names=["weights"])


def drawn(hashed: Column, share: float) -> Column:
    """Whether a 64-bit hash is among the lowest ``share`` of all."""
    return hashed <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63))


def train(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> np.ndarray:
    """Weights learned from the labellers' votes on all ``docs`` and about ``fit_documents`` of their texts."""
    voted = stored(vote(docs.withColumn("text_key", text_key()), ["doc_id", "text_key"]).select("doc_id", "text_key", "votes"), "votes")
    share = min(1.0, fit_documents / max(1, voted.count()))
    chosen = voted.where(drawn(F.xxhash64("doc_id", "text_key"), share)).join(F.broadcast(posteriors(voted, len(RULES))), "votes").select("doc_id", "text_key", "p_good").distinct()
    texts = (docs.select(F.col("doc_id").alias("_id"), text_key().alias("_key"), "text")
             .where(drawn(F.xxhash64("_id", "_key"), share))
             .join(chosen, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))))
    found = texts.select("text", "p_good").repartition(1).mapInArrow(_fit_all, "weights array<float>").first()
    return np.array(found["weights"], np.float32) if found else np.zeros(BUCKETS + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``quality``, the probability that the whole ``text`` is good."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [float(features(text.as_py()) @ weights[:-1] + weights[-1]) for text in batch.column(len(keep))]
            quality = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(quality, pa.float64())], names=[*keep, "quality"])

    fields = [docs.schema[c] for c in keep] + [T.StructField("quality", T.DoubleType())]
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, T.StructType(fields))


def classify(docs: DataFrame, keep: list[str], least: float = 0.5) -> DataFrame:
    """Train on ``docs`` and score them: the columns ``keep``, ``quality``, and ``kept`` from ``least`` on.

    Null and empty texts get the score of a text without trigrams. An empty table gives an
    empty result.
    """
    return score(docs, train(docs), keep).withColumn("kept", F.col("quality") >= least)
