import random
import re
from collections import Counter

import pytest

from rxflow.llm import collocations as col
from rxflow.operators.folds import ship_package


@pytest.fixture(autouse=True)
def changed_limits_reach_workers():
    ship_package()


def expected(rows, least, covering, top):
    """The same by plain counting."""
    times, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            total[lang] += len(words)
            times.update((lang, tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, words), a in times.items():
        if len(words) == 1 or a < least:
            continue
        longer = [n for (other, more), n in times.items() if other == lang and n >= least and len(more) > len(words) and words in (more[:-1], more[1:])]
        if any(100 * n >= covering * a for n in longer):
            continue
        cuts = [(10**6 * a * a // (times[lang, words[:k]] * times[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), times[lang, words[:k]], times[lang, words[k:]]))
    return [
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang in found for rank, (score, a, phrase, left, right) in enumerate(sorted(found[lang])[:top], 1)
    ]


def rows_of_all_kinds():
    rng = random.Random(3)
    words = ["the", "of", "New", "york", "é", "İ", "a", " b", "x" * 300, "c-d"]
    rows = []
    for i in range(400):
        picked = rng.choices(words, [8, 6, 4, 4, 3, 2, 5, 1, 1, 2], k=rng.randint(0, 40))
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"]) for w in picked)
        rows.append((rng.choice(["en", "en", "en", "und", None, ""]), text))
    return [*rows, *rows[:50], ("en", None), ("en", ""), (None, " \t\n"), ("rare", "one two three"), ("en", "a " * 5000)]


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_plain_counting(spark, monkeypatch, top):
    rows = rows_of_all_kinds()
    # Small limits, so that texts are cut and counts are handed on several times.
    monkeypatch.setattr(col, "SLICE_BYTES", 500)
    monkeypatch.setattr(col, "HELD", 2000)
    monkeypatch.setattr(col, "RANKED", 20)
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    got = [tuple(r) for r in col.collocations(table, top=top).collect()]
    assert sorted(got) == sorted(expected(rows, 10, 50, top))


def test_phrases_that_share_slots_are_counted_apart(spark, monkeypatch):
    rows = rows_of_all_kinds()
    monkeypatch.setattr(col, "SLOT_BITS", 4)
    got = [tuple(r) for r in col.collocations(spark.createDataFrame(rows, "lang string, text string")).collect()]
    assert sorted(got) == sorted(expected(rows, 10, 50, 2000))


def test_no_texts_have_no_phrases(spark):
    none = col.collocations(spark.createDataFrame([], "lang string, text string"))
    assert none.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and none.count() == 0
