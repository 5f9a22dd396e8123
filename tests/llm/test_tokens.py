import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxflow.llm.packing import QUADRATIC, pack, pack_documents
from rxflow.llm.token_store import pack_bits, read_positions, read_tokens, unpack_bits, write_tokens
from rxflow.llm.tokens import TextEncoder

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up: white space of all kinds, control strings, contractions, scripts and numbers.
PARTS = [" ", " ", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", "　", "the", "It's", "don't'", "12a3", "É", "é", "İ", "ΑΣ", "日本", "🙂", "...", "<|endoftext|>", "\x00", "'ll"]


def _texts(count):
    rng = random.Random(5)
    return ["", " ", "a  ", " a", *["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(count)]]


def _ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_LEVEL])
def test_ids_equal_those_of_the_library(path, spark, small_dir):
    texts = _texts(3000) + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = TextEncoder(path).encode([t.encode() for t in texts])
    assert [np.frombuffer(i, "<u4").tolist() for i in found] == _ids(path, texts)


@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_LEVEL])
@pytest.mark.parametrize("gap", [" " * 2_000_000, "\n \t" * 400_000])
def test_very_long_white_space_is_encoded(path, gap):
    text = f"a{gap}b"
    (found,) = TextEncoder(path).encode([text.encode()])
    assert np.frombuffer(found, "<u4").tolist() == _ids(path, [text])[0]


def plain_packing(rest, rooms):
    """Cost of each sequence when documents, longest first, go one by one to the cheapest one with room for them."""
    cost, left = [0.0] * len(rooms), list(rooms)
    for tokens in sorted(rest, reverse=True):
        while tokens:
            able = [i for i, room in enumerate(left) if room >= tokens] or [i for i, room in enumerate(left) if room]
            at = min(able, key=cost.__getitem__)
            part = min(tokens, left[at])
            left[at] -= part
            cost[at] += part + QUADRATIC * part * part
            tokens -= part
    return cost


def test_packing_places_documents_like_a_plain_loop():
    rng, capacity = random.Random(9), 2048
    tokens = [rng.randint(1, capacity - 1) for _ in range(300)]
    (_, _, length, sequence, _), used = pack(tokens, capacity)
    sizes, cost = np.bincount(sequence, length, used), np.bincount(sequence, length + QUADRATIC * length.astype(float) ** 2, used)
    assert np.allclose(cost, plain_packing(tokens, sizes.astype(int).tolist()))
    # The costliest full sequence is the one that a single document fills; others lie close together.
    full = cost[sizes == capacity]
    assert full.max() / full.min() < 1.1


def test_packing_fills_every_sequence():
    rng = random.Random(4)
    for capacity, count in ((64, 200), (2048, 500), (2048, 1), (64, 0)):
        tokens = [rng.randint(1, 4 * capacity) if rng.random() < 0.3 else rng.randint(1, capacity // 3) for _ in range(count)]
        (doc, start, length, sequence, offset), used = pack(tokens, capacity)
        ids = sorted((d, s + k) for d, s, n in zip(doc, start, length) for k in range(n))
        assert ids == [(d, k) for d, n in enumerate(tokens) for k in range(n)]
        fill = {}
        for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), length.tolist())):
            assert o == fill.get(s, 0)
            fill[s] = o + n
        assert len(fill) == used and all(n == capacity or n & (n - 1) == 0 and n < capacity for n in fill.values())
        assert sum(n < capacity for n in fill.values()) < capacity.bit_length()


def test_packed_documents_give_back_their_ids(spark):
    texts = [None, "", "same text", "same text", "long " * 5000, *_texts(50)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = pack_documents(docs, BYTE_LEVEL).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, [])) and len(p.ids) == 4 * p.length
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert found == {i: [*ids, 1] for i, ids in enumerate(_ids(BYTE_LEVEL, [t or "" for t in texts]))}
    assert all(p.doc_tokens == len(found[p.doc_id]) for p in pieces)
    assert pack_documents(docs.limit(0), BYTE_LEVEL).count() == 0


def test_bits_round_trip_at_every_width():
    rng = np.random.default_rng(1)
    for width in range(1, 33):
        for count in (0, 1, 7, 8, 1001):
            ids = rng.integers(0, 1 << width, count).astype(np.uint32)
            packed = pack_bits(ids, width)
            assert len(packed) == -(-count // 8) * width
            assert (unpack_bits(np.frombuffer(packed, np.uint8), width, count) == ids).all()


def test_stored_ids_come_back_in_document_order(spark, tmp_path):
    texts = [None, "", "word " * 300_000, *_texts(200), "twice", "twice"]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    rows = [(7 * i - 50, texts[i], 1) for i in order]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    write_tokens(docs, WORD_LEVEL, str(tmp_path / "tokens"))
    got = sorted(read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.doc_id)
    stored = np.concatenate([np.frombuffer(row.ids, "<u4") for row in got])
    for start, stop in [(0, 1), (13, 40), (len(stored) - 3, len(stored) + 9), (5, 400_000), (len(stored), len(stored) + 1)]:
        parts = sorted(read_positions(spark, str(tmp_path / "tokens"), start, stop).collect())
        found = np.concatenate([np.empty(0, "<u4"), *(np.frombuffer(p.ids, "<u4") for p in parts)])
        assert (found == stored[start:stop]).all() and (not parts or parts[0].start == start)
    for low, high in [(-50, -50), (0, 100), (-49, -48)]:
        some = sorted(read_tokens(spark, str(tmp_path / "tokens"), low, high).collect())
        assert some == [row for row in got if low <= row.doc_id <= high]
    position = 0
    for row, i, ids in zip(got, range(len(texts)), _ids(WORD_LEVEL, [t or "" for t in texts]), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (7 * i - 50, position, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
        position += len(ids) + 1
    write_tokens(docs.limit(0), WORD_LEVEL, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
