"""Hard negatives: rows of another label that are like an anchor, but less so than its positives.

The rows are dealt to groups, each indexed by one task, and the anchors pass
through all groups in blocks.  An anchor's search in a group is a threshold
join: it begins with a high least score, which few rows can reach, and lowers
it until everything looked for has been found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.llm.texts import arrow_schema, group_starts, whole_groups
from rxflow.session import new_work_dir

C = F.col
LEAST_GROUP, MOST_GROUP, FEW_GROUPS = 5_000, 100_000, 64  # rows of a group: the least while there are few groups, and the most
ANCHORS = 256  # anchors that pass through an index together
SPAN = 8  # dimensions that are indexed or left out together
LEFT_OUT = 0.3  # part of the least score that dimensions outside the index can add at most
LEVELS = (0.7, 0.4)  # least scores to begin with, as parts of the highest that counts
TOO_LONG = float(1 << 56)

FOUND = "anchor long, anchor_id long, place int, other long, other_id long, score long"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """A vector of fractions in steps of 1 / ``scale``, rounded down; numbers that are not finite become null."""

    def step(x: Column) -> Column:
        x = x.cast("double")
        return F.when(F.abs(x) < float("inf"), F.floor(x * scale))

    return F.transform(vector, step)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of rows (id, label, vector) of whole numbers.

    A row's score is its inner product with the anchor; higher scores come
    first, then smaller ids.  An anchor's positives are the first other rows
    of its label.  For each, the first rows of other labels count whose score
    is from ``low`` to ``high`` percent of the positive's, so a positive
    below 0 has none.  Numbers missing at a vector's end count as 0.  Rows
    with a null anywhere take no part, nor do vectors with a squared length of
    2 ** 56 or more, whose scores could overflow.  Rows that repeat an id are
    rows of their own.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "hard_negatives")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = C("id").isNotNull() & C("label").isNotNull() & (length < TOO_LONG)  # the length is null if any number is
    rows = vectors.select(C("id").cast("long"), C("label").cast("long"), C("vector").cast("array<bigint>"), is_anchor.alias("anchor"))
    rows.filter(usable).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    anchors, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")

    any_score = F.expr("array(named_struct('low', CAST(NULL AS BIGINT), 'high', CAST(NULL AS BIGINT)))")
    _first(search(rows, anchors.withColumn("windows", any_score), positives, same_label=True), positives).write.parquet(f"{work}/positives")
    first = spark.read.parquet(f"{work}/positives").select("anchor", C("rank").alias("nth"), C("other_id").alias("positive_id"), C("score").alias("positive_score"))

    # Each positive has its own window of scores; the windows keep the positives' order.
    window = F.struct(F.expr(f"(positive_score * {low}L + 99) div 100").alias("low"), F.expr(f"(positive_score * {high}L) div 100").alias("high"))
    asked = first.filter("positive_score >= 0").groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("nth", window.alias("window")))).alias("found"))
    asked = anchors.join(asked, C("row") == C("anchor")).select(*anchors.columns, C("found.window").alias("windows"))
    chosen = _first(search(rows, asked, negatives, same_label=False), negatives).withColumn("nth", C("place") + 1)
    return chosen.join(first, ["anchor", "nth"]).select(
        "anchor_id", "positive_id", "rank", C("other_id").alias("negative_id"), "positive_score", C("score").alias("negative_score")
    )


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first rows of each window over all groups."""
    order = Window.partitionBy("anchor", "place").orderBy(C("score").desc(), "other_id", "other")
    return found.withColumn("rank", F.row_number().over(order)).filter(C("rank") <= count)


def search(rows: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """For each of an anchor's ``windows`` of scores, the first ``count`` rows of every group, of its own label or of all others."""
    total, asking = rows.count(), anchors.count()
    groups = max(-(-total // MOST_GROUP), min(total // LEAST_GROUP, FEW_GROUPS), 1)
    hashed = F.xxhash64("row")
    columns = ["row", "id", "label", "vector", "windows"]
    indexed = rows.withColumn("windows", F.lit(None).cast(anchors.schema["windows"].dataType))
    indexed = indexed.select(F.pmod(hashed, F.lit(groups)).cast("int").alias("group"), F.lit(0).alias("turn"), *columns)
    turn = F.pmod(hashed, F.lit(asking // ANCHORS + 1)).cast("int") + 1
    passing = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), turn.alias("turn"), *columns)
    placed = indexed.union(passing).repartition(groups, "group").sortWithinPartitions("group", "turn")
    types = arrow_schema(rows, FOUND)

    def run(batches):
        index = None
        for table in whole_groups(batches, ["group", "turn"], 1):
            starts = group_starts(table, ["group", "turn"])
            for a, b in zip(starts, [*starts[1:], table.num_rows]):
                part = table.slice(a, b - a).combine_chunks()
                if part["turn"][0].as_py() == 0:
                    index = ScoreIndex(part)
                else:
                    found = index.search(part, count, same_label) if index and part["group"][0].as_py() == index.group else []
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(list(zip(*found)) or [[]] * 6, types)], schema=types)

    return placed.mapInArrow(run, FOUND)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of equal width, filled up with 0."""
    lists = vectors.combine_chunks()
    sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    out, at = np.zeros((len(sizes), max(width, sizes.max())), np.int64), np.repeat(np.arange(len(sizes)), sizes)
    out[at, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out[:, :width]


class ScoreIndex:
    """The vectors of a group by dimension, the weightiest ones first, with the lengths of what follows each."""

    def __init__(self, part: pa.Table):
        self.group = part["group"][0].as_py()
        self.row, self.id, self.label = (part[c].to_numpy() for c in ("row", "id", "label"))
        vectors = matrix(part["vector"], int(part["vector"].combine_chunks().value_lengths().to_numpy().max()))
        self.order = np.argsort(-np.square(vectors, dtype=np.float64).sum(0), kind="stable")
        self.vectors = np.ascontiguousarray(vectors[:, self.order].T)  # one line per dimension
        self.edges = [*range(0, len(self.vectors), SPAN), len(self.vectors)]
        self.rest = self._rest(self.vectors)
        self.typed = self.vectors

    def _rest(self, vectors: np.ndarray) -> np.ndarray:
        """The length of each vector from every edge on."""
        after = np.cumsum(np.square(vectors[::-1], dtype=np.float64), axis=0)[::-1]
        return np.sqrt(np.concatenate([after, np.zeros((1, vectors.shape[1]))])[self.edges])

    def search(self, part: pa.Table, count: int, same_label: bool) -> list[tuple]:
        """Rows (anchor, its id, window, other row, its id, score)."""
        anchors = np.ascontiguousarray(matrix(part["vector"], len(self.order))[:, self.order].T)
        rest = self._rest(anchors)
        windows = [[(w["low"], w["high"]) for w in ws] for ws in part["windows"].to_pylist()]
        row, names, label = (part[c].to_numpy() for c in ("row", "id", "label"))
        highest = np.array([np.inf if ws[0][1] is None else max(h for _, h in ws) for ws in windows], np.float64)
        highest = np.minimum(highest, rest[0] * self.rest[0].max())
        lowest = np.array([-np.inf if ws[0][0] is None else min(w[0] for w in ws) for ws in windows], np.float64)
        found, left = [], np.arange(len(row))
        for level in [*LEVELS, -np.inf]:
            least = lowest[left] if level < 0 else np.maximum(level * highest[left], lowest[left])
            missed = []
            for a, bound, (others, scores) in zip(left.tolist(), least, self.reaching(anchors[:, left], rest[:, left], least)):
                fits = ((self.label[others] == label[a]) == same_label) & (self.row[others] != row[a])
                others, scores = others[fits], scores[fits]
                chosen, full = [], True
                for place, (low, high) in enumerate(windows[a]):
                    inside = np.flatnonzero((scores >= (bound if low is None else low)) & (scores <= (np.inf if high is None else high)))
                    if len(inside) > count:  # equal scores are told apart by id below
                        inside = inside[scores[inside] >= -np.partition(-scores[inside], count - 1)[count - 1]]
                    full &= len(inside) >= count or (bound <= lowest[a] if low is None else bound <= low)
                    by = np.lexsort((self.row[others[inside]], self.id[others[inside]], -scores[inside]))[:count]
                    chosen += [(row[a], names[a], place, self.row[o], self.id[o], s) for o, s in zip(others[inside[by]], scores[inside[by]])]
                if full:
                    found += chosen
                else:
                    missed.append(a)
            left = np.array(missed, np.int64)
            if not len(left):
                break
        return found

    def reaching(self, anchors: np.ndarray, rest: np.ndarray, least: np.ndarray):
        """For each anchor, the rows whose scores reach its least one, with the scores.

        A row's last dimensions are not in the index where they can add only
        a small part of the least score.  The indexed ones give a partial
        score, and the lengths of the rest tell which rows can still reach it.
        """
        top = float(self.rest[0].max() * rest[0].max())
        kind = np.float32 if top < 1 << 24 else np.float64 if top < 1 << 53 else np.int64  # whole numbers stay exact
        if self.typed.dtype != kind:
            self.typed = self.vectors.astype(kind)
        typed, weights = self.typed, anchors.T.astype(kind)
        with np.errstate(divide="ignore", invalid="ignore"):
            enough = np.nan_to_num(LEFT_OUT * least / rest, nan=-np.inf, posinf=np.inf, neginf=-np.inf).min(1)
        cut = (self.rest[:-1] > enough[:-1, None]).sum(0)  # spans of each row that are indexed
        by = np.argsort(-cut, kind="stable")
        cut = cut[by]
        partial = np.zeros((len(weights), len(by)), kind)
        spans = len(self.edges) - 1
        holders = [int(np.searchsorted(-cut, -span)) for span in range(spans)]  # rows with more spans than that
        at = 0
        while at < spans:
            end = at + 1
            while end < spans and holders[end] == holders[at]:
                end += 1
            dims, n = slice(self.edges[at], self.edges[end]), holders[at]
            partial[:, :n] += weights[:, dims] @ typed[dims][:, by[:n]]
            at = end
        parts = [(int(cut[s]), s) for s in np.flatnonzero(np.diff(cut, prepend=-1))]
        for a, bound in enumerate(least):
            rows, scores = [], []
            for (indexed, begin), end in zip(parts, [*(s for _, s in parts[1:]), len(by)]):
                held = by[begin:end]
                reach = partial[a, begin:end] + rest[indexed, a] * self.rest[indexed, held] * (1 + 1e-9)
                near = np.flatnonzero(reach >= bound)
                dims = self.edges[indexed]
                exact = partial[a, begin:end][near].astype(np.int64) + anchors[dims:, a] @ self.vectors[dims:, held[near]]
                rows.append(held[near][exact >= bound])
                scores.append(exact[exact >= bound])
            yield np.concatenate(rows), np.concatenate(scores)
