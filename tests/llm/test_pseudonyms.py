"""Pseudonyms keep format, checks and links. All numbers and addresses are made up for the test."""

import datetime
import random
import re

from pairfold.llm.pseudonyms import Pseudonyms, feistel, luhn, pseudonymize

KEY = b"made up for the test"


def test_feistel_is_a_permutation():
    assert sorted(feistel(v, 27, 10, KEY, "x") for v in range(270)) == list(range(270))
    assert [feistel(v, 27, 10, KEY, "x") for v in range(9)] != [feistel(v, 27, 10, b"other", "x") for v in range(9)]


def _replace(text):
    return Pseudonyms(KEY).replace(text)


def test_valid_values_change_within_their_format():
    cases = {
        "4111111111111111": r"[2-6]\d{15}", "5500-0000-0000-0004": r"\d{4}-\d{4}-\d{4}-\d{4}", "+1 (219) 555-0563": r"\+1 \(\d{3}\) \d{3}-\d{4}", "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}", "219-555-0563": r"[2-9]\d\d-[2-9]\d\d-\d{4}",
        "78.241.210.149": r"\d{1,3}(\.\d{1,3}){3}", "2019-02-28": r"\d{4}-\d\d-\d\d", "31/12/1999": r"\d\d/\d\d/\d{4}", "078-05-1120": r"\d{3}-\d\d-\d{4}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d", "bosbt.42@mail8.example.com": r"[a-z]{5}\.\d\d@mail8\.example\.com", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    }
    for value, form in cases.items():
        new, n = _replace(f"so {value}, it")
        assert n == 1 and value not in new and re.fullmatch(f"so {form}, it", new), (value, new)
    assert luhn(re.sub(r"\D", "", _replace("5500-0000-0000-0004")[0]))
    datetime.date.fromisoformat(_replace("2019-02-28")[0])


def test_values_are_found_beside_other_digits_and_capitals():
    for value, text in {
        "4111111111111111": "4111111111111111 12/27", "4111 1111 1111 1111": "4111 1111 1111 1111 123", "5500-0000-0000-0004": "12 5500-0000-0000-0004-1234567",
        "ES91 2100 0418 4502 0005 1332": "ES91 2100 0418 4502 0005 1332 BIC", "DE89370400440532013000": "AB12 3456 7890 DE89370400440532013000 CODE", "219-555-0563": "219-555-0563 12345",
    }.items():
        new, n = _replace(text)
        before, after = text.split(value)
        assert n == 1 and value not in new and new.startswith(before) and new.endswith(after) and len(new) == len(text), (text, new)


def test_other_text_stays():
    for text in ["", "4111111111111112", "300.1.2.3", "2019-02-30", "version 1.2.3", "000-12-3456", "a@b", "12345", "DE00 3704 0044 0532 0130 00", "été 2019"]:
        assert _replace(text) == (text, 0)


def test_rows_of_ordinary_numbers_stay():
    rng = random.Random(1)
    for low, high, sign in [(10, 99, " "), (0, 9, " "), (1000, 9999, " "), (1900, 2099, " "), (100, 99999, "  "), (1, 31, "-"), (1, 9999, ", "), (1, 9999, " "), (10000, 99999, " ")]:
        for _ in range(500):
            text = sign.join(str(rng.randint(low, high)) for _ in range(40))
            assert _replace(text) == (text, 0)
    for _ in range(2000):
        years = " ".join(str(rng.randint(1900, 2099)) for _ in range(rng.randint(1, 10)))
        decimals = " ".join(f"{rng.uniform(0, 500):.{rng.randint(1, 7)}f}" for _ in range(10))
        assert _replace(years) == (years, 0) and _replace(decimals) == (decimals, 0)


def test_equal_values_stay_linked(spark):
    rows = [(1, "card 4111111111111111 and 4111 1111 1111 1111", 5), (2, "4111-1111-1111-1111 again", 5), (3, None, 5), (4, "", None), (None, "x " * 50000 + "2001-01-01", 1), (4, "", None)]
    got = pseudonymize(spark.createDataFrame(rows, "doc_id long, text string, n_replaced int"), KEY).collect()
    digits = {re.sub(r"\D", "", x) for r in got if r.doc_id in (1, 2) for x in re.findall(r"\d[\d -]+\d", r.text)}
    assert len(digits) == 1 and digits != {"4111111111111111"}
    assert sorted((str(r.doc_id), r.n_replaced) for r in got) == [("1", 2), ("2", 1), ("3", 0), ("4", 0), ("4", 0), ("None", 1)]
    assert pseudonymize(spark.createDataFrame([], "doc_id long, text string")).collect() == []
