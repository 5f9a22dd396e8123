"""Language-model scores by context-tree weighting over bytes, beside a smoothed word-count score."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.llm.texts import BATCH_ROWS, arrow_schema, text_rows, whole_groups
from rxflow.session import new_work_dir
from rxflow.sources.storage import drop_work_table

C = F.col
DEPTH = 5  # bytes of context; with the coded byte they fill 48 bits
END = b"\n"  # no word holds it, so it stands for the end of a text
PIECE_BITS = min(22, 62 - 8 * (DEPTH + 1))
PIECE = 1 << PIECE_BITS  # bytes sorted at once
NEAR_ROWS = 100_000  # byte strings weighed together, in whole groups
FLUSH = 500_000  # different words or byte strings that a task holds before it passes their counts on
# Entries whose share of the corpus is at least one in so many are looked up in
# memory; there cannot be more of them than that.  All others are joined.
COMMON_WORDS, COMMON_GRAMS = 1 << 18, 1 << 21

COUNTS = "word binary, gram long, trained long, total long"
NODES = "gram long, total long, chances array<float>, context int, node int, zeros double, ones double, weighted double"
SCORES = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long, base_score double, score double, "
    "words array<binary>, grams array<long>"
)


def held_out(doc_id) -> bool:
    """Whether a document is kept from training, by its id alone."""
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def score_documents(documents: DataFrame) -> DataFrame:
    """Scores of all texts by models of those that are not held out.

    A text is its lower-cased words (A-Z only; words end at ASCII white
    space), each followed by one separator, and an end.  ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over words and end.  ``score`` is the log10
    probability of the same text's bytes under context-tree weighting: every
    byte is eight binary choices, each coded with the Krichevsky-Trofimov
    estimates of the contexts of 0 to 5 bytes before it, mixed by how well
    each depth predicted the training texts.  ``bits_per_byte`` is its code
    length.  Null texts have no words.  Rows are scored one by one, also
    where they repeat a doc_id.
    """
    spark = documents.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    work = new_work_dir(spark, "context_tree")
    texts = text_rows(documents)
    texts.mapInArrow(_count, COUNTS).write.option("compression", "zstd").parquet(f"{work}/partial")
    partial = spark.read.schema(COUNTS).parquet(f"{work}/partial")
    words = partial.filter(C("word").isNotNull()).groupBy("word").agg(F.sum("trained").alias("count"))
    words.write.option("compression", "zstd").parquet(f"{work}/words")
    words = spark.read.schema("word binary, count long").parquet(f"{work}/words")
    grams = partial.filter(C("gram").isNotNull()).groupBy("gram").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))
    byte_model(grams, work).write.option("compression", "zstd").parquet(f"{work}/grams")
    grams = spark.read.schema("gram long, total long, log10 double").parquet(f"{work}/grams")
    for done in ("partial", "nodes"):
        drop_work_table(spark, f"{work}/{done}")

    tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    all_bytes = grams.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    common_words = words.filter(C("count") * COMMON_WORDS >= tokens).toArrow()
    common_grams = grams.filter(C("total") * COMMON_GRAMS >= all_bytes).select("gram", "log10").toArrow().sort_by("gram")
    base = float(np.log10(tokens + kinds + 1))
    known = spark.sparkContext.broadcast(
        (
            dict(zip(common_words["word"].to_pylist(), (np.log10(common_words["count"].to_numpy() + 1.0) - base).tolist())),
            common_grams["gram"].to_numpy(),
            common_grams["log10"].to_numpy(),
        )
    )
    texts.mapInArrow(_scorer(known, arrow_schema(texts, SCORES)), SCORES).write.option("compression", "zstd").parquet(f"{work}/scores")
    scores = spark.read.schema(SCORES).parquet(f"{work}/scores")
    return _add_rare(scores, words, grams, base).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-C("score") / float(np.log10(2)) / C("n_bytes")).alias("bits_per_byte"),
    )


def _add_rare(scores: DataFrame, words: DataFrame, grams: DataFrame, base: float) -> DataFrame:
    """Add to each row's sums what its rare words and byte strings score."""
    zero = F.lit(0.0)
    by_word = scores.select("row", F.explode("words").alias("word")).join(words, "word", "left").select(
        "row", (C("count") > 0).cast("long").alias("n_known"), (F.log10(F.coalesce("count", F.lit(0)) + 1) - base).alias("base_score"), zero.alias("score")
    )
    by_gram = scores.select("row", F.explode("grams").alias("gram")).join(grams, "gram").select(
        "row", F.lit(0).cast("long").alias("n_known"), zero.alias("base_score"), C("log10").alias("score")
    )
    more = by_word.unionByName(by_gram).groupBy("row").agg(*[F.sum(c).alias(f"{c}_more") for c in ("n_known", "base_score", "score")])
    sums = {c: C(c) + F.coalesce(f"{c}_more", F.lit(0)) for c in ("n_known", "base_score", "score")}
    return scores.drop("words", "grams").join(more, "row", "left").withColumns(sums)


def byte_stream(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, itself behind the ``DEPTH`` bytes before it, as one integer, and its text's number.

    A text begins after line ends.
    """
    coded = [b" ".join([*w, END]) for w in words]
    data = np.frombuffer(b"".join(END * DEPTH + c for c in coded), np.uint8).astype(np.int64)
    grams = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        grams = (grams << 8) | data[k : k + len(grams)]
    lengths = np.array([len(c) for c in coded])
    owner = np.repeat(np.arange(len(words)), lengths)
    return grams[np.arange(len(owner)) + owner * DEPTH], owner


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def _count(batches):
    """Counts of words in training texts, and of byte strings in all texts and in those."""
    words, keys, counts = Counter(), [], []

    def flush():
        key, count = np.concatenate([np.empty(0, np.int64), *keys]), np.concatenate([np.empty(0, np.int64), *counts])
        by = np.argsort(key)
        key, count = key[by], count[by]
        begin = _runs(key >> 1)
        total = np.add.reduceat(count, begin) if len(begin) else count
        trained = np.add.reduceat(count * (key & 1), begin) if len(begin) else count
        grams = key[begin] >> 1
        yield pa.RecordBatch.from_arrays([pa.nulls(len(grams), pa.binary()), grams, trained, total], ["word", "gram", "trained", "total"])
        n = pa.array(words.values(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()), pa.nulls(len(n), pa.int64()), n, n], ["word", "gram", "trained", "total"])

    for batch in batches:
        split = [(t or b"").lower().split() for t in batch.column(1).to_pylist()]
        learn = np.array([not held_out(i) for i in batch.column(0).to_pylist()], bool)
        for text, use in zip(split, learn):
            if use:
                words.update(text)
        if learn.any():
            words[END] += int(learn.sum())
        grams, owner = byte_stream(split)
        for k in range(0, len(grams), PIECE):
            part = np.sort(grams[k : k + PIECE] << 1 | learn[owner[k : k + PIECE]])
            begin = _runs(part)
            keys.append(part[begin])
            counts.append(np.diff(np.append(begin, len(part))))
        if len(words) > FLUSH or sum(map(len, keys)) > 4 * FLUSH:
            yield from flush()
            words, keys, counts = Counter(), [], []
    yield from flush()


def _scorer(known, types: pa.Schema):
    def run(batches):
        common, grams_known, log10_known = known.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            names = batch.column(0).to_pylist()
            split = [(t or b"").lower().split() + [END] for t in batch.column(1).to_pylist()]
            rare = [[w for w in text if w not in common] for text in split]
            base = [sum(map(common.get, text)) if not r else sum(common[w] for w in text if w in common) for text, r in zip(split, rare)]
            grams, owner = byte_stream([text[:-1] for text in split])
            score, unknown = np.zeros(len(names)), []
            for k in range(0, len(grams), PIECE):
                # Sorted together with their places, equal byte strings need one search.
                part = np.sort(grams[k : k + PIECE] << PIECE_BITS | np.arange(min(PIECE, len(grams) - k)))
                gram, text = part >> PIECE_BITS, owner[k + (part & (PIECE - 1))]
                begin = _runs(gram)
                at = np.minimum(np.searchsorted(grams_known, gram[begin]), max(len(grams_known) - 1, 0))
                found = grams_known[at] == gram[begin] if len(grams_known) else np.zeros(len(begin), bool)
                value = np.where(found, log10_known[at], 0.0) if len(grams_known) else np.zeros(len(begin))
                size = np.diff(np.append(begin, len(gram)))
                score += np.bincount(text, np.repeat(value, size), len(names))
                lost = ~np.repeat(found, size)
                unknown.append((text[lost], gram[lost]))
            text, gram = (np.concatenate(c) for c in zip(*unknown))
            by = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[by], np.arange(len(names) + 1))
            columns = [
                range(row, row + len(names)), names, [held_out(i) for i in names], [len(t) for t in split],
                np.bincount(owner, minlength=len(names)), [len(t) - len(r) for t, r in zip(split, rare)], base, score, rare,
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gram[by])),
            ]
            row += len(names)
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)

    return run


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up where it is exact to double precision."""
    up = x + 8
    series = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
    return series - np.log(np.prod([x + k for k in range(8)], axis=0))


def mix(stop: np.ndarray, here: np.ndarray, deeper: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """A context's chance of a bit: its own estimate and that of the longer context, if training saw that one."""
    return np.where(seen, stop * here + (1 - stop) * deeper, here)


def weigh(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's log weighted probability, and the share of its own estimate in it."""
    own = log_estimate(zeros, ones)
    weighted = np.log(0.5) + np.logaddexp(own, deeper)
    return weighted, np.exp(np.log(0.5) + own - weighted)


def byte_model(grams: DataFrame, work: str) -> DataFrame:
    """(gram, total, log10): the log10 probability of each string's last byte after those before it.

    Contexts of two and more bytes are weighed in the task that has all
    different strings with the same last two context bytes.  The contexts
    above them are one small table.
    """
    spark = grams.sparkSession
    near = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF)).cast("int")
    dealt = grams.select(near.alias("near"), "gram", "trained", "total").repartition("near").sortWithinPartitions("near", "gram")
    types = arrow_schema(grams, NODES)

    def deep(batches):
        for rows in whole_groups(batches, ["near"], NEAR_ROWS):
            yield from _deep_contexts(rows, types)

    dealt.mapInArrow(deep, NODES).write.option("compression", "zstd").parquet(f"{work}/nodes")
    nodes = spark.read.schema(NODES).parquet(f"{work}/nodes")
    # At most 256 contexts of one byte with 255 nodes each.
    last = C("context").bitwiseAND(F.lit(0xFF)).alias("last")
    top = nodes.filter(C("gram").isNull()).groupBy(last, "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).toArrow()
    counts = np.zeros((3, 256, 256))
    counts[:, top["last"].to_numpy(), top["node"].to_numpy()] = [top[c].to_numpy() for c in ("zeros", "ones", "weighted")]
    weighted, stop = weigh(*counts)
    _, stop_all = weigh(*counts[:2].sum(1), weighted.sum(0))
    tables = counts[:2], stop, counts[:2].sum(1), stop_all

    def finish(batches):
        (zeros, ones), stop, all_counts, stop_all = tables
        for batch in batches:
            gram = batch.column(0).to_numpy()
            deeper = batch.column(2).values.to_numpy().reshape(-1, 8).T.astype(float)
            node, bit = _choices(gram)
            last = gram >> 8 & 0xFF
            own = _chance(zeros[last, node], ones[last, node], bit)
            # The last column of the deeper chances is negative where training never saw the context.
            chance = mix(stop[last, node], own, np.abs(deeper), deeper > 0)
            seen = zeros[last, node] + ones[last, node] > 0
            chance = mix(stop_all[node], _chance(*all_counts[:, node], bit), chance, seen)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.log10(chance).sum(0))], ["gram", "total", "log10"])

    return nodes.filter(C("gram").isNotNull()).select("gram", "total", "chances").mapInArrow(finish, "gram long, total long, log10 double")


def _choices(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight binary choices of each last byte: node (the bits before, behind a one) and bit."""
    byte, level = gram & 0xFF, np.arange(8)[:, None]
    return (1 << level) | byte >> (8 - level), byte >> (7 - level) & 1


def _chance(zeros, ones, bit):
    return (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)


def _deep_contexts(rows: pa.Table, types: pa.Schema):
    """Chances of each string's bits from contexts of two and more bytes, and the sums of two-byte contexts."""
    gram, trained = rows["gram"].to_numpy(), rows["trained"].to_numpy().astype(float)
    node, bit = _choices(gram)
    deeper, below, chance, seen = None, None, None, None
    levels = []
    for depth in range(2, DEPTH + 1):
        context = gram >> 8 & (1 << 8 * depth) - 1
        key, at = np.unique(context << 8 | node, return_inverse=True)
        at = at.reshape(node.shape)
        counts = [np.bincount(at.ravel(), (trained * (bit == b)).ravel(), len(key)) for b in (0, 1)]
        levels.append((key, at, *counts))
    for depth, (key, at, zeros, ones) in reversed(list(enumerate(levels, 2))):
        own = _chance(zeros[at], ones[at], bit)
        if depth == DEPTH:
            weighted, chance = log_estimate(zeros, ones), own
        else:
            # The context one byte shorter lacks the byte furthest back, the highest of the key.
            parent = np.searchsorted(key, below & (1 << 8 * depth + 8) - 1)
            weighted, stop = weigh(zeros, ones, np.bincount(parent, deeper, len(key)))
            chance = mix(stop[at], own, chance, seen)
        below, deeper, seen = key, weighted, (zeros + ones)[at] > 0
    key, _, zeros, ones = levels[0]
    signed = np.where(seen, chance, -chance).astype(np.float32).T.ravel()
    n, k = len(gram), len(key)
    chances = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * 8, pa.int32()), pa.array(signed))
    nothing = lambda count, *names: [pa.nulls(count, types.field(name).type) for name in names]
    yield pa.RecordBatch.from_arrays([pa.array(gram), rows["total"].combine_chunks(), chances, *nothing(n, "context", "node", "zeros", "ones", "weighted")], schema=types)
    columns = [pa.array(c, t) for c, t in zip((key >> 8, key & 0xFF, zeros, ones, deeper), (pa.int32(), pa.int32(), *[pa.float64()] * 3))]
    yield pa.RecordBatch.from_arrays([*nothing(k, "gram", "total", "chances"), *columns], schema=types)
