"""Model comparison against leaving out every row by hand."""

import random

import pytest

from pairfold.operators.comparison import model_comparison


def _ci(rows):
    pairs = [(a, b) for k, a in enumerate(rows) for b in rows[:k] if a[0] != b[0]]
    score = sum(0.5 if a[1] == b[1] else (a[0] > b[0]) == (a[1] > b[1]) for a, b in pairs)
    return score / len(pairs) if pairs else 0.0


def _error(rows):
    if len(rows) < 2:
        return None
    without = [_ci(rows[:k] + rows[k + 1:]) for k in range(len(rows))]
    mean = sum(without) / len(rows)
    return ((len(rows) - 1) / len(rows) * sum((x - mean) ** 2 for x in without)) ** 0.5


@pytest.mark.parametrize("target_cells", [200_000, 7])
def test_errors_match_leaving_out_each_row(spark, target_cells):
    rng = random.Random(5)
    groups = {"a": [(float(rng.randrange(9)), float(rng.randrange(12))) for _ in range(60)], "b": [(y := rng.random(), y + rng.random()) for _ in range(40)],
              "constant": [(float(k), 1.0) for k in range(9)], "single": [(1.0, 1.0)], "two": [(1.0, 1.0), (2.0, 2.0)]}
    rows = [("d", "random", m, y, p) for m, r in groups.items() for y, p in r] + [("d", "alone", "a", 1.0, 1.0)]
    rng.shuffle(rows)
    got = model_comparison(spark.createDataFrame(rows, "dataset string, strategy string, model string, y double, prediction double"), target_cells).collect()
    assert sorted((r["model_a"], r["model_b"]) for r in got) == [(a, b) for a in groups for b in groups if a < b]
    for r in got:
        for side in "ab":
            of = groups[r[f"model_{side}"]]
            assert r[f"ci_{side}"] == pytest.approx(_ci(of)) and r[f"se_{side}"] == pytest.approx(_error(of), abs=1e-12)
        assert r["ci_diff"] == r["ci_a"] - r["ci_b"]
        errors = [r["se_a"], r["se_b"]]
        root = None if None in errors else (errors[0] ** 2 + errors[1] ** 2) ** 0.5
        assert r["z"] == (pytest.approx(r["ci_diff"] / root) if root and root >= 1e-12 else None)
