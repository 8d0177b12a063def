"""Feature slots, leakage of the random split and close analogues, on hand-made rows."""

import random

import pytest
from pairfold.operators.leakage import random_leakage_note


def _slot(text: str) -> int:
    """Murmur3 (32 bits, seed 42) modulo 1024."""
    turn = lambda x, k: (x << k | x >> 32 - k) & 0xFFFFFFFF
    data, h = text.encode(), 42
    for k in range(0, len(data), 4):
        word = turn(int.from_bytes(data[k:k + 4], "little") * 0xCC9E2D51 & 0xFFFFFFFF, 15) * 0x1B873593 & 0xFFFFFFFF
        h ^= word
        if k + 4 <= len(data):
            h = (turn(h, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & 0xFFFFFFFF
    h = (h ^ h >> 13) * 0xC2B2AE35 & 0xFFFFFFFF
    return (h ^ h >> 16) % 1024


RUNS = ["C", "Cl", "N", "C Cl", "Cl N", "C Cl N"]


def test_leakage_of_the_random_split(spark):
    rows = [("random", "train", "g1", "M1"), ("random", "train", "g2", "M2"), ("random", "val", "g8", "M1"), ("random", "test", "g1", "M9"),
            ("random", "test", "g8", "M2"), ("random", "test", "g7", "M7"), ("drug_cold", "train", "g7", "M7")]
    made = spark.createDataFrame([("d", *r) for r in rows], "dataset string, strategy string, fold string, group_key string, target_sequence string")
    assert [tuple(r) for r in random_leakage_note(made).collect()] == [("d", 1, 1, 3, pytest.approx(2 / 3))]
