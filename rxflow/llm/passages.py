"""Passages that repeat within or across documents, found by MinHash bands over small paragraphs."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.llm.texts import BATCH_ROWS, ROW, arrow_schema, group_starts, scanned_rows, whole_groups
from rxflow.operators.components import connected_components
from rxflow.session import new_work_dir
from rxflow.sources.storage import drop_work_table

C = F.col
SHINGLE = 5  # words
LIKENESS = 0.8  # Jaccard likeness of two paragraphs' shingles from which they count as the same
REACH = 6  # a paragraph begins where a word pair's hash is the least among so many on either side
BANDS, ROWS = 4, 2  # finds pairs at the least likeness with a chance of 1 - (1 - 0.8 ** 2) ** 4 = 98 %
LEAST_WORDS = 20  # shorter repeated passages, such as a license line, are left alone
SMALL_ROWS = 200_000  # links broadcast at most (16 bytes each)
GATHER = 200_000  # paragraphs that a task looks through at once
CROWD = 32  # different paragraphs under one band key from which the key is split before they are compared
BLOCK = 2000  # paragraphs of a split key that a task compares with as many others

PARAGRAPHS = "unit long, row long, doc_id long, first int, words int, content long, shingles array<int>"
PASSAGES = "row long, doc_id long, first int, words int, cluster_id long, removed boolean"
KEYS = "key long, content long, unit long, other long"
LINKS = "a long, b long, kind int"
COPIES, PAIR, CROWDED = range(3)  # kinds of links: equal paragraphs, two to compare, and one (a) of a crowded key (b)
MULTIPLIERS = np.random.default_rng(5).integers(1 << 62, 1 << 63, (3, max(SHINGLE, BANDS * ROWS)), np.uint64) | np.uint64(1)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per passage that repeats: doc_id, first word, words, cluster_id and whether to remove it.

    Texts are cut into small paragraphs of about a dozen words wherever their
    words say so, so a passage copied into the middle of another text is cut
    alike there.  Paragraphs that share a MinHash band are compared by the
    exact Jaccard likeness of their five-word shingles, however many share
    one, and linked ones form clusters.  In each cluster the first paragraph in reading order stays.
    Neighbouring repeated paragraphs join to passages; those under
    ``LEAST_WORDS`` words do not count.  A passage is found without the parts
    of paragraphs at its ends: of one of 100 words 84 percent, of one of 50
    words two thirds; one of 35 words is missed half the time.
    ``cluster_id`` is that of the passage's first paragraph.  Words are lower-cased (A-Z) and end at ASCII
    white space; null and short texts have no passages.
    """
    return _repeats(documents.withColumn(ROW, F.monotonically_increasing_id())).drop("row")  # read once, so any number will do


def remove_passages(documents: DataFrame) -> DataFrame:
    """``documents`` without the passages to remove; the white space behind a passage goes with it.

    Texts without one stay as they are, and no row is dropped.  Each row
    loses its own passages only, also where a doc_id is null or repeats.
    """
    columns, at = documents.columns, documents.columns.index("text")
    rows = scanned_rows(documents, "passages")
    gone = _repeats(rows).filter("removed").groupBy("row").agg(F.collect_list(F.struct("first", "words")).alias("__cuts"))

    def run(batches):
        for batch in batches:
            texts = [
                without(t, sorted((c["first"], c["words"]) for c in cuts)) if t and cuts else t
                for t, cuts in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist())
            ]
            kept = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays(kept, columns)

    joined = rows.join(gone.withColumnRenamed("row", ROW).hint("merge"), ROW, "left").select(*[rows[c] for c in columns], "__cuts")
    return joined.mapInArrow(run, documents.schema)


def without(text: str, cuts: list[tuple[int, int]]) -> str:
    """The text without so many words from each first word on."""
    begins = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)] + [len(text)]
    kept, at = [], 0
    for first, words in cuts:
        kept.append(text[at : begins[first]])
        at = begins[first + words]
    return "".join([*kept, text[at:]])


def _repeats(documents: DataFrame) -> DataFrame:
    """The passages that repeated paragraphs make up, in documents with row numbers."""
    spark = documents.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    work = new_work_dir(spark, "passages")
    texts = documents.select(C(ROW).alias("row"), "doc_id", C("text").cast("binary").alias("text"))
    texts.mapInArrow(_paragraph_rows(arrow_schema(texts, PARAGRAPHS)), PARAGRAPHS).write.parquet(f"{work}/paragraphs")
    paragraphs = spark.read.schema(PARAGRAPHS).parquet(f"{work}/paragraphs")
    clusters = connected_components(_alike(paragraphs, f"{work}/links"))
    # Both this and the join of the texts with their cuts run the same way at every size: what they join grows with the texts.
    members = clusters.select(C("node").alias("unit"), C("component").alias("cluster_id")).hint("merge")
    found = paragraphs.select("unit", "row", "doc_id", "first", "words").join(members, "unit")
    _joined(found).write.parquet(f"{work}/passages")
    for done in ("paragraphs", "links"):
        drop_work_table(spark, f"{work}/{done}")
    return spark.read.schema(PASSAGES).parquet(f"{work}/passages")


def _small(links: DataFrame) -> DataFrame:
    """``links``, broadcast where they are few."""
    return F.broadcast(links) if links.count() <= SMALL_ROWS else links


def _alike(paragraphs: DataFrame, path: str) -> DataFrame:
    """Links (a, b) that connect all paragraphs that share a band key and are alike."""
    spark = paragraphs.sparkSession
    keys = paragraphs.select("unit", "content", "shingles").mapInArrow(_first_of_batch, KEYS)
    keys.repartition("key").sortWithinPartitions("key", "content", "unit").mapInArrow(_collisions, LINKS).write.parquet(path)
    links = spark.read.schema(LINKS).parquet(path)
    copies, pairs, crowded = (links.filter(C("kind") == kind).select("a", "b") for kind in (COPIES, PAIR, CROWDED))
    found = copies.union(_verified(pairs.distinct(), paragraphs))
    if crowded.isEmpty():
        return found
    return found.union(_crowd_links(crowded.select(C("a").alias("unit"), C("b").alias("key")), paragraphs))


def _joined(found: DataFrame) -> DataFrame:
    """Neighbouring repeated paragraphs of a document as one passage, kept apart where one stays and one goes."""
    found = found.withColumn("removed", C("unit") != C("cluster_id"))
    order = Window.partitionBy("row").orderBy("first")
    new_run = F.coalesce(F.lag(C("first") + C("words")).over(order) != C("first"), F.lit(True))
    turn = new_run | (F.lag("removed").over(order) != C("removed"))
    runs = found.select("*", new_run.alias("n"), turn.alias("t")).select("*", F.sum(C("n").cast("int")).over(order).alias("run"), F.sum(C("t").cast("int")).over(order).alias("part"))
    runs = runs.withColumn("together", F.sum("words").over(Window.partitionBy("row", "run"))).filter(C("together") >= LEAST_WORDS)
    return runs.groupBy("row", "part", "removed").agg(
        F.first("doc_id").alias("doc_id"), F.min("first").alias("first"), F.sum("words").cast("int").alias("words"), F.min_by("cluster_id", "first").alias("cluster_id")
    ).select("row", "doc_id", "first", "words", "cluster_id", "removed")


def _verified(pairs: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """The pairs whose shingles are alike enough."""
    pairs = _small(pairs)
    shingles = paragraphs.select("unit", F.array_distinct("shingles").alias("shingles"))
    left = shingles.join(pairs, C("unit") == C("a")).select("a", "b", C("shingles").alias("left"))
    both = left.join(shingles, C("unit") == C("b"))
    common = F.size(F.array_intersect("left", "shingles"))
    return both.filter(common >= LIKENESS * (F.size("left") + F.size("shingles") - common)).select("a", "b")


def _crowd_links(crowded: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Links between alike paragraphs of crowded keys.

    Two sets that are alike enough share one of their rarest shingles: of n,
    at most n * (1 - ``LIKENESS``) can be missing from the other, so one more
    than that many must hold a shared one.  A key is split by these, and what
    is still large is compared block by block.
    """
    sets = paragraphs.select("unit", F.array_distinct("shingles").alias("shingles")).join(_small(crowded), "unit")
    each = sets.select("key", "unit", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("key", "shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = each.join(shared, ["key", "shingle"], "left").groupBy("key", "unit")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)).alias("holders"), "shingle"))).alias("ranked"))
    rarest = F.slice("ranked", 1, F.floor(F.size("ranked") * (1 - LIKENESS) + 1e-6).cast("int") + 1)
    split = ranked.select("key", "unit", C("ranked.shingle").alias("shingles"), F.explode(rarest).alias("by")).filter("by.holders > 1")
    blocks = F.ceil(C("by.holders") / BLOCK)
    split = split.select("key", C("by.shingle").alias("shingle"), "unit", "shingles", blocks.alias("blocks"), F.pmod(F.xxhash64("unit"), blocks).alias("block"))
    met = split.withColumn("other", F.explode(F.sequence(F.lit(0), C("blocks") - 1)))
    place = ["key", "shingle", "low", "high"]
    met = met.select("key", "shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "unit", "shingles")
    return met.repartition(*place).sortWithinPartitions(*place, "unit").mapInArrow(_compared, "a long, b long")


def _compared(batches):
    """Links within each pair of blocks."""
    place = ["key", "shingle", "low", "high"]
    for rows in whole_groups(batches, place, 10 * BLOCK):
        unit, own = rows["unit"].to_numpy(), rows["block"].to_numpy() == rows["low"].to_numpy()
        lists = rows["shingles"].combine_chunks()
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        values, starts = lists.flatten().to_numpy(), group_starts(rows, place)
        links = [np.empty((0, 2), np.int64)]
        for a, b in zip(starts, np.append(starts[1:], len(unit))):
            if b - a > 1:
                links.append(unit[a:b][alike_sets(values[ends[a] : ends[b]], ends[a : b + 1] - ends[a], np.flatnonzero(own[a:b]))])
        found = np.concatenate(links)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def alike_sets(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Pairs of sets that connect each of the ``chosen`` with all sets that are alike enough."""
    codes, sizes = np.unique(values, return_inverse=True)[1], np.diff(ends)
    marks, label, links = np.zeros(len(values), np.int32), np.arange(len(sizes)), []
    for x in chosen:
        own = codes[ends[x] : ends[x + 1]]
        marks[own] = 1
        common = np.add.reduceat(marks[codes], ends[:-1])
        marks[own] = 0
        near = np.unique(label[common >= LIKENESS * (sizes + sizes[x] - common)])
        if len(near) > 1:
            links += [(near[0], other) for other in near[1:]]
            label[np.isin(label, near)] = near[0]
            if not label.any():  # all are connected
                break
    return np.array(links, np.int64).reshape(-1, 2)


def _paragraph_rows(types: pa.Schema):
    def run(batches):
        unit = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [(t or b"").lower().split() for t in batch.column(2).to_pylist()]
            doc, first, words, content, shingles, ends = paragraphs_of(texts)
            row, names = (batch.column(i).take(pa.array(doc)) for i in (0, 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles))
            columns = [np.arange(unit, unit + len(doc)), row, names, first, words, content, lists]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)
            unit += len(doc)

    return run


def paragraphs_of(texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """Paragraphs of at least a shingle's words: text, first word, words, content hash, shingles with their ends."""
    sizes = np.array([len(t) for t in texts], np.int64)
    total = int(sizes.sum())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for t in texts for w in t), np.uint64, total)
    owner, begin = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    pairs = (hashes * MULTIPLIERS[0, 0] + np.roll(hashes, 1) * MULTIPLIERS[0, 1]) >> np.uint64(1)
    pairs[begin[sizes > 0]] = 0  # a text's first word begins a paragraph
    least = np.ones(total, bool)
    for k in range(1, min(REACH, total - 1) + 1):
        apart = owner[k:] != owner[:-k]
        least[k:] &= (pairs[k:] < pairs[:-k]) | apart
        least[:-k] &= (pairs[:-k] < pairs[k:]) | apart
    least[begin[sizes > 0]] = True
    starts = np.flatnonzero(least)
    words = np.diff(np.append(starts, total))
    whole = words >= SHINGLE
    starts, words = starts[whole], words[whole]
    if not len(starts):
        none = np.empty(0, np.int64)
        return none, none, none, none, none.astype(np.int32), np.zeros(1, np.int64)
    chains = np.zeros(max(total - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        chains += hashes[k : k + len(chains)] * MULTIPLIERS[1, k]
    counts = words - SHINGLE + 1
    ends = np.concatenate([[0], np.cumsum(counts)])
    chosen = chains[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], counts)]
    chosen ^= chosen >> np.uint64(29)
    place = np.arange(len(chosen)) - np.repeat(ends[:-1], counts)
    content = np.add.reduceat(chosen * (place.astype(np.uint64) * MULTIPLIERS[0, 2] | np.uint64(1)), ends[:-1])
    text = owner[starts]
    return text, starts - begin[text], words, content.view(np.int64), (chosen >> np.uint64(32)).astype(np.uint32).view(np.int32), ends


def band_keys(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The MinHash band keys of each paragraph, one row each."""
    hashes = shingles.view(np.uint32).astype(np.uint64)
    least = [np.minimum.reduceat(hashes * m, ends[:-1]) for m in MULTIPLIERS[2, : BANDS * ROWS]]
    keys = [sum(h * m for h, m in zip(least[b * ROWS :], MULTIPLIERS[0, :ROWS])) + np.uint64(b) for b in range(BANDS)]
    return np.stack(keys, axis=1).view(np.int64)


def _first_of_batch(batches):
    """Band keys of each different paragraph once per batch; its copies are linked to it right away.

    So a passage in a third of all documents does not send a third of all paragraphs to one task.
    """
    for rows in whole_groups(batches, ["unit"], GATHER):
        unit, content = rows["unit"].to_numpy(), rows["content"].to_numpy()
        lists = rows["shingles"].combine_chunks()
        bands = band_keys(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]))
        _, first, which = np.unique(content, return_index=True, return_inverse=True)
        copies = np.flatnonzero(first[which] != np.arange(len(unit)))
        columns = [bands[first].ravel(), np.repeat(content[first], BANDS), np.repeat(unit[first], BANDS), pa.nulls(len(first) * BANDS, pa.int64())]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["key", "content", "unit", "other"])
        # The unit as key spreads these rows.
        columns = [unit[copies], content[copies], unit[copies], unit[first][which[copies]]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["key", "content", "unit", "other"])


def _collisions(batches):
    """Links between paragraphs of one key: copies with their first, different ones in pairs, or one by one where they crowd."""
    for rows in whole_groups(batches, ["key"], GATHER):
        copies = rows["other"].is_valid().combine_chunks().to_numpy(zero_copy_only=False)
        links = [(rows["unit"].to_numpy()[copies], rows["other"].fill_null(0).to_numpy()[copies], COPIES)]
        key, content, unit = (rows[c].to_numpy()[~copies] for c in ("key", "content", "unit"))
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (content[1:] != content[:-1])])[: len(key)]
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))
        links.append((unit[~fresh], unit[first][~fresh], COPIES))
        key, unit = key[fresh], unit[fresh]
        _, which, sizes = np.unique(key, return_inverse=True, return_counts=True)
        crowded = sizes[which] > CROWD
        links.append((unit[crowded], key[crowded], CROWDED))
        key, unit = key[~crowded], unit[~crowded]
        for k in range(1, CROWD):
            near = np.flatnonzero(key[k:] == key[:-k])
            links.append((unit[near + k], unit[near], PAIR))
        a, b = (np.concatenate([link[i] for link in links]) for i in (0, 1))
        kind = np.repeat(np.array([link[2] for link in links], np.int32), [len(link[0]) for link in links])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(kind)], ["a", "b", "kind"])
