"""Held-out accuracy of the quality classifier on invented texts."""

import random

from pairfold.llm.quality import held_out, score_quality, train_quality


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 6)))
    texts, labels = [], []
    for k in range(900):
        own = [word() for _ in range(rng.randint(8, 60))]
        junk = k % 3 == 0
        texts.append((k, " ".join(f"{w.upper()}!!" if junk and k % 2 else f"{w} |" if junk else w for w in own)))
        labels.append((k, int(not junk)))
    labels += [(5, None), (None, 1), (7, 3), (9999, 0), (1, 1)]
    docs, labels = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    weights = train_quality(docs, labels)
    got = score_quality(docs, weights).withColumn("held_out", held_out("doc_id")).where("held_out").collect()
    assert len(got) > 100 and sum(r.predicted == (r.doc_id % 3 != 0) for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame([(1, None, 3.0), (1, "", 3.0), (None, " ", 3.0), (2, "word " * 200_000, 3.0)], "doc_id long, text string, score double")
    scores = [r.score for r in score_quality(odd, weights).orderBy("text").collect()]
    assert scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), weights).collect() == []
