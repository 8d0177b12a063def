"""A quality classifier: logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, one document
at a time, which keeps the weights of rare features at zero. Scoring is a sparse
dot product over the n-grams of each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.llm.textarrays import NOT_SPACE, Slice, mix, runs, slices, word_hashes, words

BITS = 18
TRAINING_DOCS = 6000
"""Labelled documents that the model is fitted on at most."""
THRESHOLD = 0.3
EPOCHS = 3
FOLDS = 5
_SAME = np.uint64(0x5A4E5A4E5A4E5A4E)


def held_out(id_col: str) -> Column:
    """Whether a row is kept out of training; rows without an id are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 0, F.lit(True))


def _features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all unigrams and bigrams of a slice, and where each document begins.

    A word also counts by its outline: its last two characters and its case,
    so that odd punctuation and shouting are seen in words never met before, and
    any word that follows itself makes the same bigram.
    """
    found = words(part, NOT_SPACE)
    single = word_hashes(part, found)
    last, first = part.data[found.ends - 1], part.data[found.starts]
    before = part.data[np.maximum(found.ends - 2, found.starts)]
    kind = lambda b: np.where((b >= 0x61) & (b <= 0x7A) | (b >= 0x80), 1, np.where((b >= 0x41) & (b <= 0x5A), 2, b.astype(np.int64) + 3))
    outline = mix((kind(first) << 20 | kind(before) << 10 | kind(last)).astype(np.uint64) + np.uint64(1 << 40))
    double = np.append(runs(single, 2), np.zeros(min(1, len(single)), np.uint64))
    double[:-1][single[1:] == single[:-1]] = _SAME
    ends = found.bounds[1:][found.bounds[1:] > found.bounds[:-1]] - 1
    double[ends] = single[ends]  # a document's last word stands alone
    slots = np.stack([single, outline, double], axis=1).ravel() >> np.uint64(64 - BITS)
    return slots.astype(np.int64), found.bounds * 3


class FollowTheLeader:
    """Logistic regression with per-coordinate FTRL-proximal updates."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, at: np.ndarray, x: np.ndarray, label: int, importance: float = 1.0) -> None:
        w = self.weights(at)
        gradient = importance * (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient * gradient


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "label"])
    examples = []
    for label, text in zip(rows["label"], rows["text"], strict=True):
        (part,) = slices(pa.array([text], pa.string()))
        at, counts = np.unique(_features(part)[0], return_counts=True)
        examples.append((np.append(at, 1 << BITS).astype(np.int32), np.append(counts / np.sqrt(max(1, counts.sum())), 1).astype(np.float32), label))
    # Both labels weigh the same in total, so the rarer one isn't given up.
    importance = len(rows) / (2 * np.maximum(1, np.bincount(rows["label"], minlength=2)))
    model = FollowTheLeader()
    for _ in range(EPOCHS):
        for at, x, label in examples:
            model.update(at, x, label, importance[label])
    weights = model.weights()
    some = np.flatnonzero(weights)
    return pd.DataFrame({"slot": some, "weight": weights[some]})


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = TRAINING_DOCS) -> np.ndarray:
    """Weights of the classifier, the last of them for documents as such.

    Only rows with a label 0 or 1 that aren't held out are learnt from, and of
    those at most ``most``, chosen by a hash of the id. An id with different
    labels has the lowest. Without any labelled text all weights are 0.
    """
    known = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").where(~held_out("id"))
             .groupBy("id").agg(F.min("label").alias("label")).withColumn("order", F.xxhash64("id")).orderBy("order").limit(most))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    found = texts.join(F.broadcast(known), "id").select(F.lit(0).alias("model"), "order", "label", "text").groupBy("model").applyInPandas(_train, "slot long, weight double")
    weights = np.zeros((1 << BITS) + 1, np.float32)
    for slot, weight in found.toPandas().itertuples(index=False):
        weights[slot] = weight
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default), then score and predicted.

    ``score`` is the probability of label 1, and ``predicted`` is 1 from
    THRESHOLD on. Null, empty and blank texts get the score of a document
    without any feature. Result columns replace columns of the same name.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.zeros(len(texts))
            for part in slices(pa.array(texts, pa.string())):
                slots, bounds = _features(part)
                sums = np.append(0, np.cumsum(model.value[slots], dtype=np.float64))[bounds]
                out[part.first:part.first + len(part)] = np.diff(sums) / np.sqrt(np.maximum(1, np.diff(bounds)))
            yield pd.Series(1 / (1 + np.exp(-np.clip(out + float(model.value[-1]), -30, 30))))

    kept = [c for c in (carry if carry is not None else docs.columns) if c not in ("score", "predicted")]
    scored = docs.select(*kept, score(F.col(text_col).cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
