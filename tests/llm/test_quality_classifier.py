import random

import numpy as np
from pyspark.sql import functions as F

from rxflow.llm import quality_classifier as qc


def made_texts(count, seed=1):
    """Made-up texts: sentences (1), or the same with signs or capitals all over (0)."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("etaoinshrd", k=rng.randint(1, 9))) for _ in range(rng.randint(5, 80))]
        good = rng.random() < 0.7
        text = " ".join(words) + "." if good else " ".join(w + "$$" for w in words) if i % 2 else "! ".join(words).upper()
        rows.append((i, text, int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_texts(1500)
    held_out = F.col("doc_id") % 3 == 1
    # The labels of texts held out are wrong, so learning from them would show.
    labels = spark.createDataFrame([(i, 1 - q if i % 3 == 1 else q) for i, _, q in rows if i % 4], "doc_id long, quality int")
    table = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string").repartition(4)
    got = {r.doc_id: r for r in qc.score_quality(table, labels, held_out).collect()}
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert np.mean([got[i].predicted == q for i, _, q in rows if i % 3 == 1]) > 0.95
    again = {r.doc_id: r.score for r in qc.score_quality(table.repartition(2), labels, held_out).collect()}
    assert max(abs(again[i] - got[i].score) for i in got) < 1e-3  # however the table is cut


def test_odd_rows_are_scored(spark):
    odd = [(None, "Some words."), (9000, None), (9001, ""), (9001, ""), (9002, " \n"), (9003, "é" * 500_000)]
    rows = [(i, t) for i, t, _ in made_texts(200)]
    labels = spark.createDataFrame([(i, q) for i, _, q in made_texts(200)] + [(None, 1), (5, None), (9999, 1)], "doc_id long, quality int")
    got = qc.score_quality(spark.createDataFrame(rows + odd, "doc_id long, text string"), labels, F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False))).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)


def test_without_labels_nothing_is_known(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    table = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {r.score for r in qc.score_quality(table, labels, F.lit(False)).collect()} == {0.5}
    assert qc.score_quality(table.limit(0), labels, F.lit(False)).count() == 0
