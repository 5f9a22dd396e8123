"""Connected components of an edge table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.session import new_work_dir
from rxflow.sources.storage import drop_work_table

C = F.col


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats,
    loops and rows with a null end do not matter.  Each round hangs a node's
    larger neighbours, then its smaller ones, below the smallest neighbour.
    The number of edges never grows and the depth of every tree shrinks
    geometrically, so long chains need few rounds.  Rounds go on until the
    edges stop changing; each is written below the shared work folder, so a
    lost executor never replays earlier rounds.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    a, b = (C(f"`{name}`") for name in edges.columns)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    before, turn = None, 0
    while True:
        links.write.parquet(f"{work}/{turn}")
        links = spark.read.parquet(f"{work}/{turn}")
        if turn:
            drop_work_table(spark, f"{work}/{turn - 1}")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or state[0] == 0:
            break
        before, turn = state, turn + 1
        links = _small_star(_large_star(links))
    nodes = links.select(C("hi").alias("node"), C("lo").alias("component"))
    return nodes.unionByName(links.select(C("lo").alias("node"), C("lo").alias("component")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the node's smallest neighbour (or itself)."""
    around = links.select(C("hi").alias("at"), C("lo").alias("to")).union(links.select("lo", "hi"))
    least = around.groupBy("at").agg(F.least(C("at"), F.min("to")).alias("least"))
    return around.filter(C("to") > C("at")).join(least, "at").select(C("to").alias("hi"), C("least").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    below = links.join(least, "hi").filter(C("lo") != C("least")).select(C("lo").alias("hi"), C("least").alias("lo"))
    return below.union(least.select("hi", "least")).distinct()
