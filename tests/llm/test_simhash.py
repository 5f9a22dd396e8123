import random
import re

import numpy as np
import xxhash

from rxflow.llm.simhash import Forest, near_duplicates, near_links, simhash


def _simhash(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def _groups(prints, radius):
    """Smallest id reachable, by comparing all pairs."""
    label = {i: i for i in prints}
    while True:
        nxt = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius) for i in prints}
        if nxt == label:
            return label
        label = nxt


def _noisy(rng, count):
    """Fingerprints of which many lie within a few bits of one another."""
    base = [rng.getrandbits(64) for _ in range(6)]
    return {i: rng.choice(base) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 9))) & (1 << 64) - 1 for i in range(count)}


def test_fingerprints_follow_the_definition():
    rng = random.Random(2)
    texts = ["", "  \n", "One", "One two THREE", "É Ü x\x1cy z A b\tc\vd", *[" ".join(rng.choices(["a", "B", "cc", "é"], k=k)) for k in range(40)]]
    assert [simhash(t.encode(), 4) for t in texts] == [_simhash(t) for t in texts]


def test_tree_search_finds_every_component():
    for seed in range(5):
        prints = _noisy(random.Random(seed), 300)
        values = np.array(list(prints.values()), np.uint64)
        assert Forest(values, np.array([0]), 4).components().tolist() == list(_groups(prints, 4).values())


def test_components_of_documents_with_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    long_text = rng.choices(words, k=900)
    near = long_text[:450] + ["changed"] + long_text[451:]
    texts = [" ".join(long_text), " ".join(near), None, "", " ", *[" ".join(rng.choices(words, k=60)) for _ in range(20)]]
    texts += texts[:8]
    rows = [(i * 3 + 5, t, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: _simhash(t or "") for i, t, _ in rows}
    assert got == {i: (prints[i], c) for i, c in _groups(prints, 4).items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sharded_links_connect_all_near_fingerprints(spark):
    prints = _noisy(random.Random(9), 400)
    rows = {}
    for i, v in prints.items():
        rows.setdefault(v - (1 << 64) if v >> 63 else v, i)
    frame = spark.createDataFrame(list(rows.items()), "fingerprint long, first_id long")
    links = [(r.a, r.b) for r in near_links(frame, 4).collect()]
    label = {i: i for i in rows.values()}
    for _ in range(50):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    expected = _groups({i: v & (1 << 64) - 1 for v, i in rows.items()}, 4)
    assert label == expected
