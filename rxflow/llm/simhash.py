"""Near duplicates by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.llm.texts import group_starts, map_batches, text_rows, whole_groups
from rxflow.operators.components import connected_components
from rxflow.session import new_work_dir

C = F.col
BITS = 64
SHARD_ROWS = 20_000  # fingerprints that one tree should hold at most, on average
TASK_ROWS = 200_000  # fingerprints that a task searches at once, in whole shards
HASHES_AT_ONCE = 1 << 18


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Texts are compared as lower-cased words (A-Z only; words end at ASCII
    white space) in shingles of ``shingle`` words.  Fingerprints link at
    ``radius`` or fewer differing bits, and ``component_id`` is the smallest
    doc_id reachable over links.  Texts without words, null ones included,
    have fingerprint zero and link like any other.  Rows without a doc_id
    keep their fingerprint and get the component of their equals.
    """
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'simhash')}/fingerprints"
    fingerprints(documents, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(classes.filter(C("first_id").isNotNull()), radius))
    classes = classes.join(linked, C("first_id") == C("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long."""

    def start():
        def step(batch):
            values = np.fromiter((simhash(t or b"", shingle) for t in batch.column(1).to_pylist()), np.uint64, len(batch))
            return [batch.column(0), values.view(np.int64)]

        return step

    return map_batches(text_rows(documents), start, "doc_id long, fingerprint long")


def simhash(text: bytes, shingle: int) -> int:
    """Bits set in over half of the XXH64 values (seed 42) of all word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, len(begins), HASHES_AT_ONCE):
        part = slice(k, k + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(begins[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view("<u8")[0])


def near_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links between the ``first_id`` of fingerprints within ``radius`` bits, enough to connect all that are.

    Fingerprints are cut into more blocks than bits may differ, so two near
    ones agree on at least one choice of blocks.  Each choice and its bits
    name a shard; a shard's fingerprints go to one task, which builds their
    BK-tree and searches it for each of them.  The more fingerprints there
    are, the more blocks must agree, which bounds the average shard.
    """
    total, equal = classes.count(), 1
    while total >> (BITS * equal // (radius + equal)) > SHARD_ROWS and equal < 4:
        equal += 1
    edges = np.linspace(0, BITS, radius + equal + 1).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, equal)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = F.explode(
        F.array(*[F.struct(F.lit(i).alias("choice"), C("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    )
    shards = classes.select(keyed.alias("shard"), "fingerprint", "first_id").select("shard.*", "fingerprint", "first_id")
    placed = shards.repartition("choice", "bits").sortWithinPartitions("choice", "bits", "first_id")

    def search(batches):
        for rows in whole_groups(batches, ["choice", "bits"], TASK_ROWS):
            yield _links(rows, radius)

    return placed.mapInArrow(search, "a long, b long")


def _links(rows: pa.Table, radius: int) -> pa.RecordBatch:
    ids = rows["first_id"].to_numpy()
    label = Forest(rows["fingerprint"].to_numpy().view(np.uint64), group_starts(rows, ["choice", "bits"]), radius).components()
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["a", "b"])


class Forest:
    """One BK-tree per shard: a node's children are keyed by their Hamming distance to it.

    All trees grow and are searched level by level with array operations.
    """

    def __init__(self, values: np.ndarray, starts: np.ndarray, radius: int):
        self.values, self.radius, total = values, radius, len(values)
        self.root = np.repeat(starts, np.diff(np.concatenate([starts, [total]])))
        self.label = np.arange(total)
        items = np.flatnonzero(self.root != np.arange(total))
        at, children, links = self.root[items], [], []
        while len(items):
            distance = np.bitwise_count(values[items] ^ values[at]).astype(np.int64)
            near = distance <= radius
            links.append((items[near], at[near]))
            edge = at * (BITS + 1) + distance
            by = np.argsort(edge, kind="stable")
            items, edge = items[by], edge[by]
            first = np.concatenate([[True], edge[1:] != edge[:-1]])
            children.append((edge[first], items[first]))
            at = items[np.maximum.accumulate(np.where(first, np.arange(len(items)), 0))][~first]
            items = items[~first]
        self.edges = np.concatenate([e for e, _ in children]) if children else np.empty(0, np.int64)
        self.child = np.concatenate([c for _, c in children]) if children else np.empty(0, np.int64)
        by = np.argsort(self.edges)
        self.edges, self.child = self.edges[by], self.child[by]
        for a, b in links:
            self._join(a, b)

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give linked items one label, their smallest position."""
        label = self.label
        while len(a):
            x, y = label[a], label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label[:] = label[label]

    def components(self, queries: int = 1 << 14) -> np.ndarray:
        """The smallest position that each fingerprint reaches within its shard."""
        for k in range(0, len(self.values), queries):
            query = np.arange(k, min(k + queries, len(self.values)))
            node = self.root[query]
            while len(query):
                distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                near = distance <= self.radius
                self._join(query[near], node[near])
                # Items below a child within the radius are all linked to the node already, so a
                # query that shares the node's label has nothing to find there.
                known = self.label[query] == self.label[node]
                low = np.maximum(distance - self.radius, np.where(known, self.radius + 1, 0))
                begin = np.searchsorted(self.edges, node * (BITS + 1) + low)
                end = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(distance + self.radius, BITS), "right")
                found = np.maximum(end - begin, 0)
                query = np.repeat(query, found)
                before = np.cumsum(found) - found
                node = self.child[np.arange(len(query)) - np.repeat(before - begin, found)]
        return self.label
