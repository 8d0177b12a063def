"""Language identification with character models of each language.

Every language has an interpolated Kneser-Ney model of four characters. The
models lie side by side: for each order one sorted array of packed n-grams with a
column of log probabilities per language, so one binary search serves all
languages. A text gets the language with the lowest cross-entropy per character. How
sure that is, and which texts are unlike any language learnt, is calibrated on
labelled texts that the models were not built from.

All n-grams are kept. Models too large for one task's memory are built and used in
parts, by language and by the symbol before the last: apart from single symbols,
all that an n-gram's probability depends on has the same symbol there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.llm.quality import held_out
from pairfold.llm.textarrays import Slice, slices

ORDER = 4
CELLS = 4_000_000
"""Log probabilities of the longest n-grams in one part of the models, about."""
CALIBRATION_DOCS = 2000
UNKNOWN = "und"
REJECTED_SHARE = 0.005
"""Share of the texts in a language that its rejection border gives up."""
_SPACE = np.uint64(0x20)
_TABLES: list[np.ndarray] = []


def _characters() -> list[np.ndarray]:
    """Symbol of each code point: lower-cased letters as they are, all else a space."""
    if not _TABLES:
        lower = np.full(0x110000, 0x20, np.uint16)
        for k in range(0x40000):  # no letters lie beyond
            if (c := chr(k)).isalpha():
                lower[k] = min(ord(c.lower()[0]), 0xFFFF)
        _TABLES.append(lower)
    return _TABLES


def symbols(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of a slice and where each document's begin.

    Between letters, anything else counts as one space. A document is read as
    if spaces stood before it; without letters it has no n-grams.
    """
    (table,) = _characters()
    text = table[np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))[part.offsets]
    letter = text != 0x20
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # the first other character after a letter
    first = starts[:-1][starts[:-1] < len(text)]
    kept[first] = letter[first]
    before = np.append(0, np.cumsum(kept))
    bounds = before[starts]
    text = text[kept]
    full = np.insert(text, np.repeat(bounds[:-1], ORDER - 1), 0x20).astype(np.uint64)
    bounds = bounds + (ORDER - 1) * np.arange(len(bounds))
    packed = full.copy()
    for back in range(1, ORDER):
        packed[back:] |= full[:-back] << np.uint64(16 * back)
    inside = np.ones(len(full), bool)
    for k in range(ORDER - 1):
        inside[bounds[:-1] + k] = False
    letters = np.append(0, np.cumsum(full != _SPACE))
    for k in np.flatnonzero(letters[bounds[1:]] == letters[bounds[:-1]]):
        inside[bounds[k]:bounds[k + 1]] = False
    return packed[inside], np.append(0, np.cumsum(inside))[bounds]


@dataclass
class LanguageModels:
    """Log probabilities of some languages by order, for n-grams whose symbol before the last is in one bucket."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoffs: list[np.ndarray] = field(default_factory=list)
    unseen: float = 0.0
    bucket: int = 0
    buckets: int = 1

    @classmethod
    def build(cls, counted: pd.DataFrame, whole: Totals | None = None, bucket: int = 0, buckets: int = 1) -> LanguageModels:
        """From the columns lang, gram, n of the longest n-grams; of a part only, with the totals of the ``whole``."""
        models = cls(whole.languages if whole else sorted(counted["lang"].unique()), bucket=bucket, buckets=buckets)
        level = _by_language(counted, models.languages)
        levels = [level]
        for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters before an n-gram
            level = [np.unique(grams & np.uint64((1 << 16 * order) - 1), return_counts=True) for grams, _ in level]
            levels.append([(g, n.astype(float)) for g, n in level])
        if whole:
            levels[-1] = _by_language(whole.single, models.languages)
        alphabet = whole.alphabet + 1 if whole else max(1, len(np.unique(np.concatenate([g for g, _ in levels[-1]])))) + 1 if level else 1
        models.unseen = -float(np.log(alphabet))
        for order, level in enumerate(reversed(levels), 1):
            every = np.unique(np.concatenate([g for g, _ in level])) if level else np.zeros(0, np.uint64)
            heads = np.unique(every >> np.uint64(16))
            logs, backoffs = np.zeros((len(every), len(level))), np.zeros((len(heads), len(level)))
            lower = models._lower(every, order - 1)
            for k, (grams, counts) in enumerate(level):
                once, twice = whole.rare[models.languages[k], order] if whole else ((counts == 1).sum(), (counts == 2).sum())
                discount = once / (once + 2 * twice) if once and twice else 0.5
                at, place = np.searchsorted(heads, grams >> np.uint64(16)), np.searchsorted(every, grams)
                total, kinds = np.bincount(at, counts, len(heads)), np.bincount(at, minlength=len(heads))
                rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
                share = np.zeros(len(every))
                share[place] = (counts - discount) / total[at]
                logs[:, k] = np.log(share + rest[np.searchsorted(heads, every >> np.uint64(16))] * np.exp(lower[:, k]))
                backoffs[:, k] = np.log(rest)
            for store, value in ((models.grams, every), (models.logs, logs.astype(np.float32)), (models.contexts, heads), (models.backoffs, backoffs.astype(np.float32))):
                store.append(value)
        return models

    def _lower(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Log probabilities of the last ``order`` symbols of each n-gram."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), self.unseen, np.float32)
        grams = grams & np.uint64((1 << 16 * order) - 1) if order < ORDER else grams
        table = self.grams[order - 1]
        if not len(table):
            return self._lower(grams, order - 1)
        at = np.minimum(np.searchsorted(table, grams), len(table) - 1)
        out = self.logs[order - 1][at]
        missing = np.flatnonzero(table[at] != grams)
        if len(missing):
            heads, table = grams[missing] >> np.uint64(16), self.contexts[order - 1]
            at = np.minimum(np.searchsorted(table, heads), len(table) - 1)
            out[missing] = np.where((table[at] == heads)[:, None], self.backoffs[order - 1][at], 0) + self._lower(grams[missing], order - 1)
        return out

    def entropies(self, part: Slice) -> np.ndarray:
        """This part's share in the cross-entropy per character of each document under each language; NaN without letters."""
        grams, bounds = symbols(part)
        sums = np.zeros((len(part), len(self.languages)))
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            own = (grams >> np.uint64(16) & np.uint64(0xFFFF)) % np.uint64(self.buckets) == self.bucket
            logs = np.zeros((len(grams), len(self.languages)), np.float32)
            logs[own] = self._lower(grams[own], ORDER)
            sums[full] = np.add.reduceat(logs, bounds[:-1][full], axis=0, dtype=np.float64)
        return np.where(np.diff(bounds)[:, None] > 0, -sums / np.maximum(1, np.diff(bounds))[:, None], np.nan)


@dataclass
class Totals:
    """What the probabilities in a part take from all n-grams of its languages."""

    languages: list[str]
    single: pd.DataFrame
    """Number of different symbols before each symbol."""
    rare: dict[tuple[str, int], tuple[int, int]]
    """How many n-grams of a language and order were counted once and twice."""
    alphabet: int


def _by_language(counted: pd.DataFrame, languages: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    found = dict(list(counted.groupby("lang")))
    return [(found.get(x, counted[:0])["gram"].to_numpy(np.int64).view(np.uint64), found.get(x, counted[:0])["n"].to_numpy(float)) for x in languages]


@dataclass
class Languages:
    """The models of all languages in parts, and how to read their cross-entropies."""

    languages: list[str]
    parts: list[Broadcast] = field(default_factory=list)
    columns: list[int] = field(default_factory=list)
    """The language of each value that the parts give for a text, one part after the other."""
    sharpness: float = 10.0
    borders: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def calibrate(self, found: np.ndarray, languages: list[str]) -> None:
        """Set how sharply a lead in cross-entropy counts, and each language's rejection border."""
        own = np.array([self.languages.index(x) if x in self.languages else -1 for x in languages], int)
        usable = (own >= 0) & ~np.isnan(found).any(axis=1)
        own, found = own[usable], found[usable]
        self.borders = np.full(len(self.languages), np.inf)
        if len(own):
            loss = {s: -np.log(np.maximum(1e-9, _confidence(found, s)[np.arange(len(own)), own])).mean() for s in (1, 2, 5, 10, 20, 50, 100)}
            self.sharpness = float(min(loss, key=loss.get))
            for k in np.unique(own):
                self.borders[k] = np.quantile(found[own == k, k], 1 - REJECTED_SHARE) * 1.05


def _joined(values: list[np.ndarray | None], columns: list[int], languages: int) -> np.ndarray:
    """Cross-entropies by language from what the parts gave for each text; NaN for null."""
    flat = np.array([np.full(len(columns), np.nan) if v is None else v for v in values], float).reshape(-1, len(columns))
    out = np.zeros((len(flat), languages))
    for k, column in enumerate(columns):
        out[:, column] += flat[:, k]
    return out


def _measured(rows: DataFrame, models: Languages) -> DataFrame:
    """``rows`` with _values, what all parts give for the column _text."""
    def measure(part: Broadcast):
        @F.pandas_udf("array<double>")
        def values(texts: pd.Series) -> pd.Series:
            return pd.Series([v for p in slices(pa.array(texts, pa.string())) for v in part.value.entropies(p)], dtype=object)
        return values("_text")

    if len(models.parts) == 1:
        return rows.withColumn("_values", measure(models.parts[0]))
    # A task holds one part only, so each part reads the texts anew.
    key = F.xxhash64("_text")
    texts = rows.where("_text is not null").select("_text")
    found = reduce(DataFrame.union, [texts.select(key.alias("_key"), F.lit(k).alias("part"), measure(part).alias("values")) for k, part in enumerate(models.parts)])
    found = (found.groupBy("_key", "part").agg(F.first("values").alias("values")).groupBy("_key")
             .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", "values"))), lambda x: x["values"])).alias("_values")))
    return rows.withColumn("_key", key).join(found, "_key", "left").drop("_key")


def _confidence(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    lead = np.exp(-sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
    return lead / lead.sum(axis=1, keepdims=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of each language in a task."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, inverse = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)

    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        for part in slices(batch.column(1)):
            grams, bounds = symbols(part)
            own = languages[part.first:part.first + len(part)]
            for language in set(own):
                chosen = grams[np.repeat(own == language, np.diff(bounds))]
                chosen.sort()
                first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])[:len(chosen)])
                parts = held.setdefault(language, [])
                parts.append((chosen[first], np.diff(np.append(first, len(chosen)))))
                if len(parts) > 30:
                    parts[:] = [merged(parts)]
    for language, parts in held.items():
        grams, counts = merged(parts)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def _parts(sizes: list[int], cells: int) -> list[tuple[int, int, int]]:
    """First language, end and number of buckets of each group of languages."""
    out, first = [], 0
    for k in range(1, len(sizes) + 1):
        if k == len(sizes) or sum(sizes[first:k + 1]) * (k + 1 - first) > cells:
            out.append((first, k, -(-sum(sizes[first:k]) * (k - first) // cells)))
            first = k
    return out


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", cells: int = CELLS, calibration: int = CALIBRATION_DOCS) -> Languages:
    """Models of all languages that rows with a non-null language have, held-out rows aside.

    The counts cover every such row but for at most ``calibration``, and no more
    than a fifth, that set the confidence. The driver builds one part of the models
    at a time, of about ``cells`` log probabilities; n-grams of one language with the same
    symbol before the last stay together. A language whose texts have no letter isn't learnt.
    """
    known = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
             .where(~held_out("id") & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(5)) == 0).select("id").distinct().orderBy(F.xxhash64("id", F.lit(1))).limit(calibration)
    chosen = chosen.sparkSession.createDataFrame(chosen.collect(), "id long")
    counted = (known.join(F.broadcast(chosen), "id", "left_anti").select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint())
    level, sizes, rare = counted, {}, {}
    for order in range(ORDER, 0, -1):
        if order < ORDER:  # lower orders count the different characters before an n-gram
            level = level.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1)).alias("gram")).agg(F.count("*").alias("n")).checkpoint()
        for r in level.groupBy("lang").agg(F.count("*").alias("size"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect():
            sizes.setdefault(r["lang"], r["size"])
            rare[r["lang"], order] = r["once"], r["twice"]
    models, alphabet = Languages(sorted(sizes)), level.select("gram").distinct().count()
    for first, end, buckets in _parts([sizes[x] for x in models.languages], cells):
        names = models.languages[first:end]
        whole = Totals(names, level.where(F.col("lang").isin(names)).toPandas(), rare, alphabet)
        for bucket in range(buckets):
            own = F.col("lang").isin(names) & (F.shiftrightunsigned("gram", 16).bitwiseAND(F.lit(0xFFFF)) % buckets == bucket)
            models.parts.append(docs.sparkSession.sparkContext.broadcast(LanguageModels.build(counted.where(own).toPandas(), whole, bucket, buckets)))
            models.columns += range(first, end)
    if models.languages:
        found = _measured(known.join(F.broadcast(chosen), "id").select("lang", F.col("text").alias("_text")), models).select("lang", "_values").limit(2 * calibration).collect()
        models.calibrate(_joined([r["_values"] for r in found], models.columns, len(models.languages)), [r["lang"] for r in found])
    return models


def identify_language(docs: DataFrame, models: Languages, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default), then lang_pred, score and accepted.

    ``score`` is the confidence from 0 to 1. ``accepted`` is false for a text
    that is less like its best language than nearly all texts in that language.
    A null text, one without letters, and any text when no language was learnt,
    are ``und`` with score 0 and not accepted. Equally good languages go to the first
    by name. Result columns replace columns of the same name.
    """
    names, columns, sharpness, borders = np.array([*models.languages, UNKNOWN], object), models.columns, models.sharpness, models.borders

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(values: pd.Series) -> pd.DataFrame:
        found = _joined(list(values), columns, len(names) - 1)
        best, score, accepted = np.full(len(found), len(names) - 1), np.zeros(len(found)), np.zeros(len(found), bool)
        rows = np.flatnonzero(~np.isnan(found[:, 0]))
        if len(rows):
            at = found[rows].argmin(axis=1)
            best[rows], score[rows] = at, _confidence(found[rows], sharpness).max(axis=1)
            accepted[rows] = found[rows, at] <= borders[at]
        return pd.DataFrame({"lang_pred": names[best], "score": score, "accepted": accepted})

    made = ["lang_pred", "score", "accepted"]
    kept = [c for c in (carry if carry is not None else docs.columns) if c not in made]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(text_col).cast("string").alias("_text"))
    if models.languages:
        found = _measured(rows, models).select("_row", predict("_values").alias("_found"))
    else:
        found = rows.select("_row", F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")).alias("_found"))
    return found.select(*[F.col("_row").getField(c).alias(c) for c in kept], "_found.*")
