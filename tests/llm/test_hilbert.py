from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from rxflow.llm.hilbert import hilbert_index, hilbert_shards


def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark):
    for dimensions in (2, 3):
        names = [f"d{i}" for i in range(dimensions)]
        cells = spark.createDataFrame(list(product(range(16), repeat=dimensions)), ", ".join(f"{n} int" for n in names))
        rows = sorted(cells.withColumn("at", hilbert_index(F.array(*names), dimensions)).collect(), key=lambda r: r["at"])
        assert [r["at"] for r in rows] == list(range(16**dimensions))
        assert all(sum(abs(a[n] - b[n]) for n in names) == 1 for a, b in zip(rows, rows[1:]))


def _table(spark, count):
    # A third of the rows share all their metadata; some are null.
    rows = [(i, "hot" if i % 3 == 0 else f"src{i % 20}", None if i % 11 == 0 else i * 37 % 1000 if i % 3 else 5, i % 7) for i in range(count)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long, shards int")


def test_shards_are_even_gapless_and_narrow(spark):
    for count in (0, 5, 1000, 1003):
        got = hilbert_shards(_table(spark, count), "doc_id", ["source", "size"], 16).collect()
        assert sorted(r.doc_id for r in got) == list(range(count))
        sizes = Counter(r.shard for r in got)
        assert all(count // 16 <= sizes[s] <= -(-count // 16) for s in range(16))
        slots = {s: sorted(r.slot for r in got if r.shard == s) for s in sizes}
        assert all(v == list(range(len(v))) for v in slots.values())
    sources = {s: {r.source for r in got if r.shard == s} for s in range(16)}
    assert sum(map(len, sources.values())) < 16 * 21 / 2
