import random
from collections import Counter

from rxflow.llm.repetition import RepetitionLimits, measure, repetition_rules


def _brute(text):
    """(windows, covered, longest) by comparing every pair of positions."""
    w = text.split()
    reach = [0] * len(w)
    for i in range(len(w)):
        for j in range(i + 1, len(w)):
            k = 0
            while j + k < len(w) and w[i + k] == w[j + k]:
                k += 1
            reach[i], reach[j] = max(reach[i], k), max(reach[j], k)
    cover = [{p + k for p in range(len(w)) if reach[p] >= least for k in range(reach[p])} for least in (3, 5)]
    return len(cover[0]), len(cover[1]), max([r for r in reach if r >= 3], default=0)


def test_counts_match_comparing_all_positions():
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 90))) for _ in range(150)]
    texts += ["", "x", "a b c " * 40, "x y z\n" * 3]
    columns = measure([t.encode() for t in texts], RepetitionLimits())
    assert list(zip(*(c.tolist() for c in columns[4:7]))) == [_brute(t) for t in texts]


def test_verdicts_and_odd_rows(spark):
    clean = " ".join(f"word{i}" for i in range(120))
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [
        (1, clean, "x"),
        (2, clean, None),
        (3, None, "x"),
        (4, "", "x"),
        (5, "spam " * 100, "x"),
        (6, f"{clean}\n{passage}\n{passage}", "x"),  # 60 of 180 words are in a repeated passage
        (7, "é# <b>\n\n \n \nüber| \nüber| ", "x"),
        (8, clean * 2000, "x"),
    ]
    got = {r.doc_id: r for r in repetition_rules(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()}
    assert {k for k, r in got.items() if r.kept} == {1, 2}
    assert {k for k, r in got.items() if r.base_failed} == {3, 4, 5, 7, 8}
    assert (got[6].covered_words, got[6].longest_repeat, got[6].n_dup_lines) == (60, 30, 1)
    assert (got[7].n_words, got[7].word_chars, got[7].n_symbols, got[7].n_dup_lines) == (4, 15, 5, 1)
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert Counter(got[8].asDict().keys()) == Counter(got[1].asDict().keys())
