"""Held-out accuracy of language identification, and the models as probability distributions."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa

from pairfold.llm.language import LanguageModels, identify_language, symbols, train_languages
from pairfold.llm.quality import held_out
from pairfold.llm.textarrays import slices

SYLLABLES = {"aa": ["the", "ing", "and", "er", "st"], "bb": ["que", "eau", "ment", "é", "oi"], "cc": ["sch", "ung", "ü", "ein", "ß"]}


def _text(rng, lang, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, n)))


def test_n_grams_are_each_documents_own():
    read = lambda texts: [[x.tolist() for x in np.split(symbols(p)[0], symbols(p)[1][1:-1])] for p in slices(pa.array(texts, pa.string()))][0]
    texts = ["Ab, c", "", "12 34", None, " é", "a1"]
    assert read(texts) == [read([t])[0] for t in texts]
    pack = lambda s: sum(ord(c) << 16 * k for k, c in enumerate(reversed(s)))
    assert read(["Ab, c"])[0] == [pack(s) for s in ("   a", "  ab", " ab ", "ab c")]


def test_probabilities_sum_to_one():
    rng = random.Random(1)
    grams = [symbols(p)[0] for lang in SYLLABLES for p in slices(pa.array([_text(rng, lang) for _ in range(50)]))]
    rows = pd.concat([pd.DataFrame({"lang": lang, "gram": g.view(np.int64)}).groupby(["lang", "gram"]).size().rename("n").reset_index() for lang, g in zip(SYLLABLES, grams, strict=True)])
    models = LanguageModels.build(rows)
    alphabet = models.grams[0]
    for head in (grams[0][5] >> np.uint64(16), np.uint64(0x61) << np.uint64(32)):
        total = np.exp(models._lower((head << np.uint64(16)) | alphabet, 4)).sum(axis=0)
        assert ((total > 0.9) & (total <= 1.0001)).all()


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(k, _text(rng, lang), lang) for k, lang in enumerate(list(SYLLABLES) * 200)]
    rows += [(2000, None, "aa"), (2001, "12 !", "bb"), (2002, "the", None), (None, "the ing", "aa"), (2003, "", "cc"), (2003, "", "cc"), (2004, "ы" * 300, None), (2005, "the and " * 100_000, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = train_languages(docs)
    got = identify_language(docs, models).withColumn("held_out", held_out("doc_id")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    judged = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 2000]
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.98 * len(judged) > 80
    assert {r.lang_pred for r in got if not any(c.isalpha() for c in r.text or "")} == {"und"}
    assert [r.accepted for r in got if r.doc_id == 2004] == [False]
    nothing = identify_language(docs, train_languages(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_models_in_parts_keep_every_n_gram(spark):
    rng = random.Random(3)
    rows = [(k, _text(rng, lang), lang) for k, lang in enumerate(list(SYLLABLES) * 60)] + [(900, None, "aa"), (901, "12", None), (902, "the", None), (902, "the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole, parts = train_languages(docs), train_languages(docs, cells=150)
    assert len(whole.parts) == 1 and len(parts.parts) > 3
    assert set().union(*(p.value.grams[3].tolist() for p in parts.parts)) == set(whole.parts[0].value.grams[3].tolist())
    one, many = ({(r.doc_id, r.text): r for r in identify_language(docs, m).collect()} for m in (whole, parts))
    assert one.keys() == many.keys() and identify_language(docs, parts).count() == len(rows)
    for k, r in one.items():
        assert (r.lang_pred, r.accepted) == (many[k].lang_pred, many[k].accepted) and abs(r.score - many[k].score) < 1e-3
