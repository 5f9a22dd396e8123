import datetime as dt

from pyspark.sql import functions as F

from rxflow.functions.ranking import group_positions
from rxflow.functions.times import iso_utc_text, parse_instant


def test_group_positions_spread_a_hot_group(spark):
    # One group holds most rows; another is small; names repeat, ids break ties.
    rows = [("big", f"n{i % 37:02d}", f"id{i:05d}") for i in range(3000)] + [("small", None, "z"), ("small", "a", "y")]
    df = spark.createDataFrame(rows, "list string, name string, id string")
    got = {(r["list"], r["id"]): r["position"] for r in group_positions(df, "list", [F.col("name").asc_nulls_last(), F.col("id")]).collect()}
    for lst in ("big", "small"):
        members = sorted((r for r in rows if r[0] == lst), key=lambda r: (r[1] is None, r[1] or "", r[2]))
        assert [got[(lst, r[2])] for r in members] == list(range(1, len(members) + 1))


def test_instant_parsing_and_text(spark):
    texts = ["2026-01-02T03:04:05Z", "2026-01-02T03:04:05.5+05:30", "2026-01-02 03:04:05", "", "2026-02-30T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 1, 2, 3, 4, 5), dt.datetime(2026, 1, 1, 21, 34, 5, 500000), None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2026, 1, 2, 3, 4, 5),), (dt.datetime(2026, 1, 2, 3, 4, 5, 1200),)], "ts timestamp")
    assert [r[0] for r in ts.select(iso_utc_text(F.col("ts"))).collect()] == [
        "2026-01-02T03:04:05+00:00", "2026-01-02T03:04:05.001200+00:00",
    ]


def test_broadcast_only_under_a_proven_bound(spark):
    import datetime as dt

    from rxflow.sources.tables import broadcast_if_small, latest_extract_rows

    extracts = spark.createDataFrame(
        [("a", dt.date(2026, 1, 1)), ("b", dt.date(2026, 1, 1)), ("a", dt.date(2026, 2, 1))], "k string, extract_date date"
    )
    assert latest_extract_rows(extracts) == 1
    assert latest_extract_rows(extracts.limit(0)) == 0
    facts = spark.range(100).withColumnRenamed("id", "k")
    small = facts.join(broadcast_if_small(spark.range(5).withColumnRenamed("id", "k"), 5, max_rows=10), "k")
    large = facts.join(broadcast_if_small(spark.range(5).withColumnRenamed("id", "k"), 50, max_rows=10), "k")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().sparkPlan().toString()
    assert small.count() == large.count() == 5
