import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rxflow.llm.spot_signatures import ANCHORS, fingerprint, likeness, signatures, similar_classes, text_classes

LONG = " ".join(f"the alpha{i} beta{i}, and gamma{i}." for i in range(50))


def _spots(text):
    """Chains of three content words behind an anchor, as tuples."""
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    content = [w for w in words if w not in ANCHORS]
    found, k = set(), 0
    for i, w in enumerate(words):
        if w not in ANCHORS:
            if i and words[i - 1] in ANCHORS:
                found.add(tuple(content[k : k + 3]))
            k += 1
    return found or {tuple(content[k : k + 3]) for k in range(len(content))}


def test_signatures_are_chains_behind_anchors(spark):
    texts = [LONG, "The cat is on THE mat; a dog and the bird", "no anchor here", "no anchor but at the end, the", "the", "the the", "", "Theater of a.b", "über la été", "and the end", "x " + "the " * 20_000 + "end", " ".join(f"q{i}" for i in range(20_000))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", signatures(F.col("text")).alias("s")).collect()
    # Signatures are 32-bit hashes; none of these texts has two chains with the same one.
    assert [len(r.s) for r in rows] == [max(1, len(_spots(r.text))) for r in rows]
    assert all(r.s == sorted(set(r.s)) for r in rows)


def test_likeness_follows_shared_chains(spark):
    edited = LONG[: len(LONG) * 2 // 3] + "the other words of a text that is new " * 5
    pairs = [(LONG, LONG), (LONG, edited), (LONG, "the cat of a house"), (None, ""), ("", "x"), ("same", "same"), (LONG, None), (LONG * 300, LONG)]
    frame = spark.createDataFrame(pairs, "a string, b string").withColumns({c: signatures(F.col(c)) for c in "ab"})
    rows = frame.select(likeness(F.col("a"), F.col("b")).alias("like"), fingerprint(F.col("a")).alias("fa"), fingerprint(F.col("b")).alias("fb")).collect()
    a, b = _spots(LONG), _spots(edited)
    assert abs(rows[1].like - len(a & b) / len(a | b)) < 1e-9
    assert [round(r.like, 2) for r in rows[2:7]] == [0, 1, 0, 1, 0] and rows[0].like == 1 and rows[7].like > 0.9
    assert all((r.fa == r.fb) == (r.like == 1) for r in rows)


@pytest.mark.parametrize("least", [0.8, 0.5, 1.0])
def test_similar_classes_are_those_of_a_full_comparison(spark, least):
    rng = random.Random(2)
    texts = [None, "", "x", "no anchor here"]
    for _ in range(30):
        words = [f"the w{rng.randrange(400)} v{rng.randrange(3)}" for _ in range(rng.randint(3, 60))]
        for _ in range(4):  # versions of one text that differ more and more, and one copy
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"the new{rng.randrange(10**6)}"
        texts.append(texts[-1])
    frame = spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1), (0, None, 1)], "doc_id long, text string, spots int").repartition(4)
    sets = {3 * i: frozenset(_spots(t or "")) or t or "" for i, t in enumerate(texts)}
    first = {}
    for i, spots in sets.items():
        first.setdefault(spots, i)
    assert {(r.doc_id, r.class_id) for r in text_classes(frame).collect()} == {(i, first[s]) for i, s in sets.items()}
    kinds = [(i, s) for s, i in first.items() if isinstance(s, frozenset)]
    alike = {(i, j): len(a & b) / len(a | b) for (i, a), (j, b) in combinations(kinds, 2)}
    got = {(r.a, r.b): round(r.likeness, 9) for r in similar_classes(frame, least).collect()}
    assert got == {pair: round(value, 9) for pair, value in alike.items() if value >= least}
    assert bool(got) == (least < 1)
