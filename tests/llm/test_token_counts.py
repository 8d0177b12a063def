"""Token counts against the vocabulary's own library."""

import os
import random

import pytest

from pairfold.llm.token_counts import MODEL, TokenCounter, count_tokens, read_pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), MODEL)
ODD = ["", " ", "  a  b ", "a\n\nb\tc\r", "<s> </s> <unk> <0x0A>", "▁x ▁", "ａ ﬁ 😀 \x00", "x" * 5000, "日本語 テキスト", "naïve café — “quoted”", "a" * 3 + " " * 40 + "b", "é"]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=PATH)


def test_counts_equal_the_library(library):
    counter, rng = TokenCounter(read_pieces(PATH)), random.Random(3)
    signs = "aaeeiinnsttr  \n.,ABÉßñ09-▁日😀\t'\""
    for text in ODD + ["".join(rng.choices(signs, k=rng.randint(1, 80))) for _ in range(3000)]:
        assert counter.count(text) == len(library.encode(text)), repr(text)


def test_rows_nulls_and_limit(spark, library):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, None), (None, "hi"), (3, None)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_tokens"), limit=20).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 20) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
