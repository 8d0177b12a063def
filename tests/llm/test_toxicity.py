"""Toxicity learnt from document labels. All texts are made up for the test; the insults are invented words."""

import math
import random

import numpy as np
import pytest

from pairfold.llm.toxicity import SENTENCE_WORDS, held_out, score_toxicity, train_toxicity

INSULTS = ["zorgel", "plümpf", "quazz"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 6)))
    texts, labels = [], []
    for k in range(900):
        sentences = [" ".join(word() for _ in range(rng.randint(3, 12))) for _ in range(rng.randint(1, 30))]
        if k % 4 == 0:
            at = rng.randrange(len(sentences))
            sentences[at] += f" {rng.choice(INSULTS)}"
        texts.append((k, rng.choice([". ", "!\n", "? "]).join(sentences)))
        labels.append((k, int(k % 4 == 0)))
    labels += [(5, None), (None, 1), (7, 3), (9999, 0), (1, 0)]
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_and_their_sentences(labelled):
    docs, labels = labelled
    got = score_toxicity(docs, train_toxicity(docs, labels)).withColumn("held_out", held_out("doc_id")).where("held_out").collect()
    assert len(got) > 200 and sum(r.predicted == (r.doc_id % 4 == 0) for r in got) >= 0.98 * len(got)
    for r in got:
        blamed = [r.text[s["first"]:s["after"]] for s in r.sentences]
        assert all(any(w in s for w in INSULTS) and not set(s) & set(".!?\n") for s in blamed)
        assert not r.predicted or len(blamed) == 1


def test_score_is_the_noisy_or_of_the_sentences(spark, labelled):
    model = train_toxicity(*labelled)
    score = lambda text: score_toxicity(spark.createDataFrame([(text,)], "text string"), model).first().score
    sentences = ["abc zorgel", "quazz", "ab cd ef", "x " * SENTENCE_WORDS]
    assert score(". ".join(sentences)) == pytest.approx(1 - math.prod(1 - score(s) for s in sentences))
    assert score("x " * SENTENCE_WORDS * 2) == pytest.approx(1 - (1 - score("x")) ** 2)


def test_odd_rows(spark, labelled):
    docs, labels = labelled
    model = train_toxicity(docs, labels)
    rows = [(1, None, 3.0), (1, "", 3.0), (None, " ?! ", 3.0), (2, "word " * 200_000 + "zorgel", 3.0), (2, "Zorgel!", None), (2, "Zorgel!", None)]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score double"), model).collect()
    assert sorted(round(r.score, 1) for r in got)[:3] == [0, 0, 0] and sum(r.predicted for r in got) == 3
    assert {tuple(s[:2]) for r in got for s in r.sentences if r.text == "Zorgel!"} == {(0, 6)}
    nothing = train_toxicity(docs, labels.limit(0))
    assert len(nothing.hashes) == 0 and np.ptp([r.score for r in score_toxicity(spark.createDataFrame([("a",), ("zorgel",)], "text string"), nothing).collect()]) == 0
    assert score_toxicity(docs.limit(0), model).collect() == []
