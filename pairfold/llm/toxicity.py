"""Toxic texts and the sentences that make them so, learnt from labels of whole documents.

Each sentence has its own probability of being toxic, and a document is toxic
unless all its sentences are harmless (noisy-or). Labels exist for documents only, so
training divides a toxic label among the sentences by how likely each is to blame,
while a clean label clears every sentence. One insult in a very long text thus counts
as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairfold.llm.textarrays import ALNUM, Slice, Words, slices, word_hashes, words

TRAINING_DOCS = 100_000
"""Labelled documents that the model is fitted on at most."""
FEATURES = 100_000
"""Words with a weight at most, those that tell most first."""
THRESHOLD = 0.7
SENTENCE_WORDS = 40
"""Text without full stops is cut into sentences of so many words."""
FOLDS = 3
CLEAR = 20.0
"""Least log-likelihood ratio of a word that gets a weight."""
WRONG = 0.01
"""Share of toxic labels taken for mistakes, so that no sentence has to explain them."""
SHRINK = 0.02
TURNS = 100
START = -6.0
_ENDS = np.zeros(256, bool)
_ENDS[[0x0A, 0x21, 0x2E, 0x3F]] = True

_FOUND = "score double, sentences array<struct<first: int, after: int, score: double>>"
_SENTENCES = pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32()), ("score", pa.float64())]))


def held_out(id_col: str) -> Column:
    """Whether a row is kept out of training; rows without an id are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 1, F.lit(True))


@dataclass
class Model:
    """Weights of words by sorted hash, and the weight that every sentence has."""

    hashes: np.ndarray
    weights: np.ndarray
    base: float

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.weights[at], 0.0)


def _sentences(part: Slice, found: Words) -> np.ndarray:
    """The first word of each sentence of a slice."""
    stops = np.append(0, np.cumsum(_ENDS[part.data]))
    begins = np.zeros(len(found.starts), bool)
    begins[1:] = stops[found.starts[1:]] > stops[found.ends[:-1]]
    begins[found.bounds[:-1][found.bounds[:-1] < len(begins)]] = True
    first = np.flatnonzero(begins)
    place = np.arange(len(begins)) - np.repeat(first, np.diff(np.append(first, len(begins))))
    return np.flatnonzero(place % SENTENCE_WORDS == 0)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and in how many toxic ones, each word is found."""
    for batch in batches:
        hashes, toxic = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        labels = batch.column(0).to_numpy().astype(np.int64)
        for part in slices(batch.column(1)):
            found = words(part, ALNUM)
            own = word_hashes(part, found)
            for k in range(len(part)):
                hashes.append(np.unique(own[found.bounds[k]:found.bounds[k + 1]]))
                toxic.append(np.full(len(hashes[-1]), labels[part.first + k]))
        seen, at, found = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(found), pa.array(np.bincount(at, np.concatenate(toxic), len(seen)).astype(np.int64))], ["hash", "found", "toxic"])


def _examples(known: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each document, the known words with their sentences, and the number of sentences."""
    for batch in batches:
        rows = []
        for part in slices(batch.column(1)):
            found = words(part, ALNUM)
            first, own = _sentences(part, found), word_hashes(part, found)
            at = np.searchsorted(known, own)
            word = np.flatnonzero(np.append(known, 0)[at] == own)
            of = np.searchsorted(first, word, "right") - 1
            bounds, firsts = np.searchsorted(word, found.bounds), np.searchsorted(first, found.bounds)
            for k in range(len(part)):
                mine = slice(bounds[k], bounds[k + 1])
                rows.append((at[word[mine]], of[mine] - firsts[k], firsts[k + 1] - firsts[k]))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in range(2)), pa.array([r[2] for r in rows], pa.int64())], ["label", "words", "of", "sentences"])


def _train(known: int, rows: pd.DataFrame) -> pd.DataFrame:
    """Weights that make the labels likely under the noisy-or of all sentences; the last one counts for every sentence."""
    lengths = rows["words"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(rows)), lengths)
    at, of = (np.concatenate([np.zeros(0, np.int64), *rows[c]]) for c in ("words", "of"))
    _, begins, sentence = np.unique(doc * (int(rows["sentences"].max()) + 1) + of, return_index=True, return_inverse=True)
    doc = doc[begins]
    toxic_doc = rows["label"].to_numpy() == 1
    others = rows["sentences"].to_numpy() - np.bincount(doc, minlength=len(rows))  # sentences without any known word
    # A weight's step grows while its slope keeps its sign, and shrinks when the sign turns.
    weights, steps, before = np.append(np.zeros(known), START), np.full(known + 1, 0.1), np.zeros(known + 1)
    for _ in range(TURNS):
        score = np.bincount(sentence, weights[at], len(doc)) + weights[-1]
        toxic, plain = (1 / (1 + np.exp(-np.clip(z, -30, 30))) for z in (score, weights[-1]))
        harmless = np.exp(np.bincount(doc, np.log1p(-toxic), len(rows)) + others * np.log1p(-plain))
        blame = np.where(toxic_doc, -harmless * (1 - WRONG) / (1 - (1 - WRONG) * harmless), 1)
        slope = np.bincount(at, (blame[doc] * toxic)[sentence], known + 1) + SHRINK * weights
        slope[-1] = (blame[doc] * toxic).sum() + (blame * others * plain).sum()
        turned = np.sign(slope) * np.sign(before)
        steps = np.clip(np.where(turned > 0, steps * 1.2, np.where(turned < 0, steps * 0.5, steps)), 1e-6, 1)
        before = np.where(turned < 0, 0, slope)
        weights -= np.sign(before) * steps
    return pd.DataFrame({"word": np.arange(known + 1), "weight": weights})


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = TRAINING_DOCS) -> Model:
    """A model fitted on at most ``most`` labelled documents, chosen by a hash of the id.

    Only ids with a label 0 or 1 that aren't held out are learnt from. An id with
    different labels counts as toxic, and each text of a repeated id counts. Words
    get a weight if their share of toxic documents differs clearly from that of all
    documents. Without both labels nothing is learnt: each sentence then has the same low score.
    """
    known = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").where(~held_out("id"))
             .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    lessons = texts.join(F.broadcast(known), "id").select("label", "text")
    total, toxic = lessons.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    nothing = Model(np.zeros(0, np.uint64), np.zeros(0), START)
    if not 0 < toxic < total:
        return nothing
    # Log-likelihood ratio of a word's own share of toxic documents against that of all.
    share, rate = F.col("toxic") / F.col("found"), toxic / total
    part = lambda p, q: F.when(p > 0, p * F.log(p / q)).otherwise(0.0)
    counts = lessons.mapInArrow(_counts, "hash long, found long, toxic long").groupBy("hash").agg(F.sum("found").alias("found"), F.sum("toxic").alias("toxic"))
    telling = (counts.withColumn("clear", 2 * F.col("found") * (part(share, rate) + part(1 - share, 1 - rate))).where(F.col("clear") >= CLEAR)
               .orderBy(F.desc("clear"), "hash").limit(FEATURES).select("hash").toPandas())
    hashes = np.sort(telling["hash"].to_numpy(np.int64).view(np.uint64))
    examples = lessons.mapInArrow(partial(_examples, hashes), "label int, words array<long>, of array<long>, sentences long").where("sentences > 0")
    sample = examples.orderBy(F.xxhash64("words", "of", "sentences"), "label").limit(most).withColumn("model", F.lit(0))
    rows = sample.groupBy("model").applyInPandas(lambda rows: _train(len(hashes), rows), "word long, weight double").toPandas().sort_values("word")
    return Model(hashes, rows["weight"].to_numpy()[:-1], float(rows["weight"].iloc[-1])) if len(rows) else nothing


def _score(model: Model, texts: pa.Array, threshold: float) -> list[pa.Array]:
    scores, located = [np.zeros(0)], []
    for part in slices(texts):
        found = words(part, ALNUM)
        first = _sentences(part, found)
        own: list[list[dict]] = [[] for _ in range(len(part))]
        harmless = np.zeros(len(part))
        if len(first):
            z = np.add.reduceat(model.weigh(word_hashes(part, found)), first) + model.base
            docs = np.searchsorted(found.bounds, first, "right") - 1
            some, begins = np.unique(docs, return_index=True)
            harmless[some] = np.add.reduceat(-np.logaddexp(0, z), begins)
            toxic = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            hit = np.flatnonzero(toxic >= threshold)
            chars = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
            last = np.append(first[1:], len(found.starts)) - 1
            base = chars[part.offsets[docs[hit]]]
            for doc, a, b, p in zip(docs[hit].tolist(), (chars[found.starts[first[hit]]] - base).tolist(), (chars[found.ends[last[hit]]] - base).tolist(), toxic[hit].tolist(), strict=True):
                own[doc].append({"first": a, "after": b, "score": p})
        scores.append(-np.expm1(harmless))
        located += own
    return [pa.array(np.concatenate(scores)), pa.array(located, _SENTENCES)]


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default), then score, sentences, predicted.

    ``score`` is the probability that at least one sentence is toxic, and
    ``predicted`` is 1 from ``threshold`` on. ``sentences`` has the character range
    [first, after) and the score of each sentence that reaches the threshold by itself.

    Null and empty texts and texts without letters or digits have score 0.
    Repeated rows are scored one by one. Result columns replace columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_score(shared.value, batch.column(1), threshold)], ["row", "score", "sentences"])

    made = ["score", "sentences", "predicted"]
    kept = [c for c in (carry if carry is not None else docs.columns) if c not in made]
    packed = docs.select(F.struct(*([F.col(c) for c in kept] or [F.lit(True).alias("_")])).alias("row"), F.col(text_col).cast("string").alias("text"))
    scored = packed.mapInArrow(score, StructType([packed.schema["row"], *StructType.fromDDL(_FOUND)]))
    return scored.select(*[F.col("row").getField(c).alias(c) for c in kept], "score", "sentences", (F.col("score") >= threshold).cast("int").alias("predicted"))
