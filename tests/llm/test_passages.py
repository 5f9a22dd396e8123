import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from rxflow.llm import passages
from rxflow.llm.passages import LEAST_WORDS, PARAGRAPHS, band_keys, remove_passages, repeated_passages, without


def _words(rng, count):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(count)]


def _documents(seed=3):
    """Texts of random words; some hold a passage that others hold too."""
    rng = random.Random(seed)
    passages = [_words(rng, n) for n in (55, 80, 200)]
    docs, holders = {}, {}
    for i in range(120):
        text = _words(rng, rng.randint(60, 400))
        if i % 4 == 0:
            p, at = i // 4 % 3, rng.randrange(len(text))
            text[at:at] = passages[p]
            holders[i] = (p, at)
        docs[i] = text
    return docs, holders, passages


def test_shared_passages_are_found_and_clean_texts_left_alone(spark):
    docs, holders, shared = _documents()
    rows = [(i, (" " if i % 2 else "\n").join(t), "x") for i, t in docs.items()]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "license line " * 4, "x"), (1003, "license line " * 4, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, cluster_id string").repartition(5)
    got = repeated_passages(frame).collect()
    assert {r.doc_id for r in got} == set(holders)
    for r in got:
        p, at = holders[r.doc_id]
        # A paragraph at the passage's edge may reach a few words beyond and still be alike.
        assert at - 3 <= r.first and r.first + r.words <= at + len(shared[p]) + 3 and r.words >= LEAST_WORDS / 2
    clean = {r.doc_id: r for r in remove_passages(frame).collect()}
    assert len(clean) == len(rows)
    changed = {i for i, text, _ in rows if clean[i].text != text}
    assert changed < set(holders) and len(changed) >= len(holders) - 3 * 6
    for i, text, _ in rows:
        if i in holders:
            words = text.split()
            p = holders[i][0]
            own = [w for w in words if w not in shared[p]]
            assert len(own) - len([w for w in clean[i].text.split() if w not in shared[p]]) <= 6
    assert repeated_passages(frame.limit(0)).count() == 0 and remove_passages(frame.limit(0)).count() == 0


def test_whole_copies_repeat(spark):
    text = " ".join(_words(random.Random(1), 300))
    frame = spark.createDataFrame([(i, text) for i in range(6)], "doc_id long, text string").repartition(3)
    got = repeated_passages(frame).collect()
    assert {r.doc_id for r in got if r.removed} == {r.doc_id for r in got} - {r.doc_id for r in got if not r.removed}
    assert sum(not r.removed for r in got) == 1 and all(r.words > 290 for r in got)


def test_cut_words_take_their_white_space_along():
    assert without(" a b\n\nc  d e ", [(1, 2), (4, 1)]) == " a d "


def test_rows_that_share_an_id_lose_only_their_own_passages(spark):
    rng = random.Random(4)
    text, other = (" ".join(_words(rng, n)) for n in (300, 40))
    rows = [(1, text), (1, text), (2, other), (2, f"{other} {text}"), (None, text), (None, "short")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = remove_passages(frame).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
    words = [w for r in got for w in r.text.split()]
    assert set(words) == set(f"{text} {other} short".split())
    assert len(words) < len(f"{text} {other} short".split()) + 60


def test_alike_paragraphs_link_however_many_share_a_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 100)
    rng = random.Random(5)
    template, sets = [rng.getrandbits(31) for _ in range(16)], []
    for _ in range(400):  # alike in pairs; different pairs share the template only
        own = [rng.getrandbits(31) for _ in range(4)]
        sets += [template + own, template + own[1:] + [rng.getrandbits(31)]]
    sets += [template + [rng.getrandbits(31)] for _ in range(300)]  # all alike
    keys = band_keys(np.array(sum(sets, []), np.int32), np.cumsum([0, *map(len, sets)]))
    holders = defaultdict(list)
    for i, row in enumerate(keys.tolist()):
        for key in row:
            holders[key].append(i)
    assert max(map(len, holders.values())) > 300
    order = list(range(len(sets)))
    rng.shuffle(order)
    rows = [(i, i, i, 0, 24, rng.getrandbits(62), sets[i]) for i in order]
    links = [(r.a, r.b) for r in passages._alike(spark.createDataFrame(rows, PARAGRAPHS).repartition(3), f"{tmp_path}/links").collect()]

    def alike(a, b):
        a, b = set(sets[a]), set(sets[b])
        return len(a & b) >= 0.8 * len(a | b)

    expected = {pair for group in holders.values() for pair in combinations(group, 2) if alike(*pair)}
    assert all(alike(*pair) for pair in links if max(pair) < 800)
    assert _groups(links, len(sets)) == _groups(expected, len(sets))


def _groups(links, count):
    label = list(range(count))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return [root(i) for i in range(count)]
