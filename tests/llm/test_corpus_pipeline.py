import random

import pytest

from corpus_pipeline import keep_one_of_each, keep_quality, run
from rxflow.llm.texts import ROW, scanned_rows


def _text(rng, count=200):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(count))


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(6)
    a, b = _text(rng), _text(rng)
    rows = [(7, a, "x"), (7, a, "x"), (9, a, "y"), (7, b, "z")]
    got = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3), "")
    assert got.columns == ["doc_id", "text", "source"]
    assert sorted(map(tuple, got.collect())) == sorted([(7, a, "x"), (7, b, "z")])


def test_documents_without_an_id_are_judged_like_others(spark):
    rng = random.Random(8)
    a, b, c = (_text(rng) for _ in range(3))
    rows = [(None, a), (None, b), (None, b), (None, "too short"), (3, c), (3, "too short"), (4, None), (5, b)]
    kept = keep_quality(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([r for r in rows if r[1] in (a, b, c)], kept.schema).collect()))
    first = keep_one_of_each(spark, kept, "").collect()
    assert {(r.doc_id, r.text) for r in first} == {(None, a), (3, c), (5, b)} and len(first) == 3


def test_rows_of_files_have_the_same_numbers_at_every_reading(spark, tmp_path):
    made = spark.range(1000).withColumnRenamed("id", "doc_id").repartition(7)
    made.write.parquet(f"{tmp_path}/documents")
    first, again = (
        dict(scanned_rows(spark.read.parquet(f"{tmp_path}/documents").repartition(n), "test").select(ROW, "doc_id").collect()) for n in (1, 5)
    )
    assert first == again and len(first) == 1000
    assert scanned_rows(made, "test").select(ROW).distinct().count() == 1000  # not from files


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_whole_pipeline(spark, data_root, tmp_path, folder):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    if folder == "empty":
        docs = docs.limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = run(spark, str(tmp_path)).collect()
    # Every document left lies in the sequences as a whole, and no two pieces overlap.
    held, ends = {}, {}
    for p in pieces:
        held[p.doc_id, p.doc_tokens] = held.get((p.doc_id, p.doc_tokens), 0) + p.length
        ends.setdefault(p.sequence_id, []).append((p.offset, p.offset + p.length))
    assert all(held[key] % key[1] == 0 for key in held)
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert (len(held) > 100) == (folder == "odd")
