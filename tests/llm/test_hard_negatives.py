import random

import pytest
from pyspark.sql import functions as F

from rxflow.llm import hard_negatives as hard
from rxflow.operators.folds import ship_package


@pytest.fixture(autouse=True)
def changed_limits_reach_workers():
    ship_package()


def expected(rows, positives=5, negatives=10, low=30, high=90):
    """The same by comparing everything."""
    rows = [r for r in rows if None not in r and None not in r[2]]
    found = []
    for me in rows:
        if me[0] % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(me[2], r[2])), r[0], r[1]) for r in rows if r is not me)
        for score, positive, _ in [s for s in scored if s[2] == me[1]][:positives]:
            fit = [s for s in scored if s[2] != me[1] and low * -score <= 100 * -s[0] <= high * -score][:negatives]
            found += [(me[0], positive, rank, other, -score, -s) for rank, (s, other, _) in enumerate(fit, 1)]
    return found


def made_rows(size, count=400, wide=20, seed=5):
    rng = random.Random(seed)
    centres = [[rng.randint(-size, size) for _ in range(wide)] for _ in range(4)]
    rows = [(i, i % 3, [c + rng.randint(-size // 2, size // 2) for c in centres[i % 4]]) for i in range(count)]
    same = [5 * size // 4] * wide  # a vector that many rows share
    return rows + [(count + i, i % 2, same) for i in range(count // 3)]


@pytest.mark.parametrize("size", [4, 60, 100_000, 30_000_000])
def test_negatives_equal_comparing_everything(spark, monkeypatch, size):
    monkeypatch.setattr(hard, "LEAST_GROUP", 150)
    monkeypatch.setattr(hard, "ANCHORS", 16)
    odd = [(1000, 0, []), (1001, 1, [size]), (1010, 2, [0] * 20), (None, 1, [1] * 20), (1020, None, [1] * 20), (1030, 1, None), (1040, 1, [1, None])]
    rows = made_rows(size) + odd
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<bigint>, score string").repartition(3)
    got = [tuple(r) for r in hard.hard_negatives(table, F.col("id") % 10 == 0).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1]), (2, 2, [1])], "id long, label int, vector array<bigint>")
    assert hard.hard_negatives(table.limit(0), F.col("id") > 0).count() == 0
    assert hard.hard_negatives(table, F.lit(False)).count() == 0
