"""Sharding in Hilbert-curve order of several metadata columns, so that filters on any of them skip shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.llm.texts import once

C = F.col
BITS = 4  # sixteen steps per dimension
RUN_ROWS = 1 << 20  # rows of one cell that are numbered together


def hilbert_shards(rows: DataFrame, key: str, dimensions: Sequence[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place there, gapless from 0).

    Each dimension (a numeric or string column) is cut into sixteen steps
    with about as many rows each, in the order of its values; nulls share the
    first step.  Rows are sorted by the Hilbert index of their steps and cut
    into runs whose row counts differ by one at most.  ``key`` orders rows of
    one cell.  ``rows`` is read several times and has to be a stored table
    of narrow rows.
    """
    names = [f"__{i}" for i in range(len(dimensions))]
    values = {n: _ordinal(rows, d) for n, d in zip(names, dimensions)}
    cuts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    bounds = rows.select(*[v.alias(n) for n, v in values.items()]).agg(*[F.percentile_approx(n, cuts, 1000).alias(n) for n in names]).first()
    placed = rows.withColumns(
        {n: sum((F.coalesce(v > F.lit(b), F.lit(False)).cast("int") for b in sorted(set(bounds[n] or []))), F.lit(0)) for n, v in values.items()}
    )
    # A cell may hold a third of all rows: it is numbered in parts of bounded size, dealt by the key's hash.
    cells = placed.groupBy(*names).agg(F.floor(F.count("*") / RUN_ROWS + 1).alias("__parts"))
    cells = cells.withColumn("__index", hilbert_index(F.array(*names), len(names)))  # at most 16 ** dimensions rows
    placed = placed.join(F.broadcast(cells), names).withColumn("__part", F.pmod(F.xxhash64(key), "__parts"))
    group = Window.partitionBy("__index", "__part")
    before = Window.orderBy("__index", "__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per cell and part: at most the number of cells plus one per RUN_ROWS rows.
    counts = placed.groupBy("__index", "__part").agg(F.count("*").alias("__n"))
    offsets = counts.select("__index", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    total = rows.count()
    at = C("__before") + F.row_number().over(group.orderBy(key)) - 1
    ranked = placed.join(F.broadcast(offsets), ["__index", "__part"]).withColumn("__at", at)
    return ranked.select(
        *[C(f"`{c}`") for c in rows.columns],
        F.expr(f"int(__at * {shards} div {max(total, 1)})").alias("shard"),
        F.expr(f"__at - (__at * {shards} div {max(total, 1)} * {total} + {shards - 1}) div {shards}").alias("slot"),
    )


def hilbert_index(steps: Column, dimensions: int) -> Column:
    """The place on the Hilbert curve of a cell, given its step (below ``2 ** BITS``) in each dimension as an array.

    From the highest bit down, the lower bits of a cell are mirrored or
    swapped as the curve turns; the Gray code of the result is its place.
    """
    turns = F.array(
        *[F.struct(F.lit(1 << bit).alias("bit"), F.lit(at).alias("at")) for bit in reversed(range(1, BITS)) for at in range(dimensions)]
    )

    def turn(cell: Column, now: Column) -> Column:
        low, own, first = now["bit"] - 1, F.get(cell, now["at"]), F.get(cell, F.lit(0))
        mirrored = own.bitwiseAND(now["bit"]) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            cell,
            lambda v, at: F.when(mirrored, F.when(at == 0, v.bitwiseXOR(low)).otherwise(v))
            .when((at == 0) | (at == now["at"]), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    def place(cell: Column) -> Column:
        sums = F.transform(F.array(*map(F.lit, range(1, dimensions + 1))), lambda k: F.aggregate(F.slice(cell, F.lit(1), k), F.lit(0), lambda a, v: a.bitwiseXOR(v)))
        return once(sums, lambda gray: once(_flips(F.element_at(gray, -1)), lambda flips: _interleaved(gray, flips, dimensions)))

    return once(F.aggregate(turns, steps, turn), place)


def _flips(last: Column) -> Column:
    flips = F.lit(0)
    for bit in range(1, BITS):
        flips = flips.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << bit)) != 0, (1 << bit) - 1).otherwise(0))
    return flips


def _interleaved(gray: Column, flips: Column, dimensions: int) -> Column:
    """The bits of all dimensions in turn, the highest first."""
    bits = [F.shiftright(F.get(gray, F.lit(at)).bitwiseXOR(flips), bit).bitwiseAND(F.lit(1)) for bit in reversed(range(BITS)) for at in range(dimensions)]
    return sum((b.cast("long") * (1 << k) for k, b in enumerate(reversed(bits))), F.lit(0).cast("long"))


def _ordinal(rows: DataFrame, name: str) -> Column:
    """A number in the order of the column's values; strings count by their first six bytes."""
    column = C(f"`{name}`")
    if dict(rows.dtypes)[name] != "string":
        return column.cast("double")
    return F.conv(F.rpad(F.hex(F.substring(column.cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")
