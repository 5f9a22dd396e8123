"""Phrases whose words occur together more often than apart, by dynamic itemset counting.

The texts are dealt to a few shards, which are scanned in a cycle.  Single
words are counted from the start.  A longer phrase is counted from the scan
after which both phrases that it is made of, without its last and without its
first word, have been seen often enough, and until every shard had its turn.
So lengths overlap, and phrases that cannot be frequent are never counted.

The scans know phrases by their hashes only, and keep in a table of fixed
size from which scan on each slot of hashes counts.  Phrases that share a hash
or a slot can only be counted too early or too high, so no frequent one is
lost.  A last scan counts the few that are left by their words.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.llm.texts import BATCH_ROWS, arrow_schema
from rxflow.session import new_work_dir
from rxflow.sources.storage import drop_work_table

C = F.col
SHARDS = 2
SLOT_BITS = 24
NEVER = 255
SLICE_BYTES = 1 << 22  # text that is cut into words at once
HELD = 1 << 22  # words that a task counts together before it hands the counts on
ID_BITS = 21  # a word's number within a task, so that three fit into 63 bits
VOCABULARY = 1 << 20  # different words from which counts are handed on early; a slice adds fewer than as many again
RANKED = 100_000  # phrases of a language that are ranked together before the best are compared

TOTALS = "key long, n long"
PHRASES = "lang string, size int, phrase binary, n long"
# A key is a phrase's hash with its length in bits 6 and 7 and the scan that it counts from in the last six.
SIZE, START = 6, 63
MIX = np.random.default_rng(12).integers(1 << 62, 1 << 63, 3, np.uint64) | np.uint64(1)
# Capital letters as small ones, tabs as spaces, and a byte that no text has between pieces.
LETTERS = bytes(
    0xFF if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def collocations(documents: DataFrame, least: int = 10, covering: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language: lang, rank, phrase, a, l, r, n, score.

    Words end at spaces and tabs, and phrases do not cross ``.,;:!?`` or line
    ends; capitals (A-Z) count as small letters.  A phrase seen ``a`` times,
    ``least`` at least, is cut in two parts seen ``l`` and ``r`` times;
    its score is a * a / (l * r) in whole millionths, at the cut where that
    is least, the first such one.  Phrases of two words that lie in one of
    three words seen at least ``covering`` percent as often are left out.
    ``n`` is the language's number of words.  Ties go to the more frequent
    phrase, then to the first in byte order.  Null texts have no words, and
    texts without a language are of ``und``.  Repeated rows count each time.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "collocations")
    counted = phrase_counts(documents, least, work).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    counted.filter((C("n") >= least) | (C("size") == 0)).withColumn("phrase", C("phrase").cast("string")).write.parquet(f"{work}/frequent")
    drop_work_table(spark, f"{work}/texts")
    frequent, words = spark.read.parquet(f"{work}/frequent").filter("size > 0"), spark.read.parquet(f"{work}/frequent").filter("size = 0")
    best = _best(_uncovered(_scored(frequent), frequent, covering), top)
    return best.join(words.select("lang", "n"), "lang").select("lang", C("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def phrase_counts(documents: DataFrame, least: int, work: str) -> DataFrame:
    """(lang, size, phrase, n) in parts, of all phrases seen ``least`` times and a few more; size 0 has the number of words.

    Leaves the texts by shard in the folder ``work``.
    """
    spark = documents.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), C("text").cast("binary").alias("text"))
    # Row numbers deal every source and language to all shards.
    texts.filter("text IS NOT NULL").withColumn("shard", F.monotonically_increasing_id() % SHARDS).write.partitionBy("shard").parquet(f"{work}/texts")
    stored = spark.read.schema("lang string, text binary, shard int").parquet(f"{work}/texts")
    starts, totals = np.full((3, 1 << SLOT_BITS), NEVER, np.uint8), None
    for scan in count():
        begun = starts[:2][starts[:2] != NEVER]
        if scan >= SHARDS and (not len(begun) or begun.max() + SHARDS <= scan):
            break
        shared = spark.sparkContext.broadcast(starts[:2].tobytes())
        shard = stored.filter(C("shard") == scan % SHARDS).select("lang", "text")
        new = shard.mapInArrow(_counting(lambda: PhraseScan(shared.value, scan), arrow_schema(documents, TOTALS)), TOTALS)
        summed = (new if totals is None else new.union(totals)).groupBy("key").agg(F.sum("n").alias("n"))
        # A phrase that every shard had its turn with, and that is still rare, is done with.
        counting = C("key").bitwiseAND(START) + SHARDS > scan + 1
        summed.filter(counting | (C("n") >= least)).write.parquet(f"{work}/totals/{scan}")
        if scan:
            drop_work_table(spark, f"{work}/totals/{scan - 1}")
        totals = spark.read.schema(TOTALS).parquet(f"{work}/totals/{scan}")
        _note_frequent(totals.filter(C("n") >= least), starts, scan + 1)
        shared.destroy()
    drop_work_table(spark, f"{work}/totals")
    often = spark.sparkContext.broadcast(np.packbits(starts != NEVER, axis=1).tobytes())
    return stored.select("lang", "text").mapInArrow(_counting(lambda: PhraseNames(often.value), arrow_schema(documents, PHRASES)), PHRASES)


def _note_frequent(often: DataFrame, starts: np.ndarray, scan: int) -> None:
    """Let slots of frequent phrases count from ``scan`` on; they come as bitmaps, at most 2 MB a length."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS) + 1
    size = F.shiftright("key", SIZE).bitwiseAND(3).alias("size")
    found = often.select(size, slot.alias("slot")).groupBy("size", F.expr("bitmap_bucket_number(slot)").alias("part"))
    for size, part, bits in found.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))")).collect():
        own = starts[size - 1, (part - 1) << 15 : part << 15]
        own[np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")[: len(own)].astype(bool) & (own == NEVER)] = scan


def _counting(start, types: pa.Schema):
    """Run a counter, which ``start`` makes, over the words of (lang, text) rows."""

    def run(batches):
        counter, held = start(), 0
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for lang in sorted(set(langs)):
                texts, last = batch.column(1).filter(pc.equal(batch.column(0), lang)).to_pylist(), []
                for words in words_of(b"\xff".join(t.translate(LETTERS) for t in texts)):
                    counter.add(lang, last + words, len(last))
                    last, held = (last + words)[-2:], held + len(words)
                    if held >= HELD or max(len(v.hashes) for v in counter.vocabulary.values()) > VOCABULARY:
                        yield counter.counted(types)
                        counter, held = start(), 0
        yield counter.counted(types)

    return run


def words_of(text: bytes):
    """The words of a translated text, with a mark between pieces, a slice at a time."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].replace(b"\xff", b" \xff ").split()
        begin = end


class Vocabulary:
    """The words of one language that a task has met, with a number and a hash each; 0 is the mark between pieces."""

    def __init__(self, lang: str):
        self.seed = xxhash.xxh32_intdigest(lang)
        self.number = defaultdict(count().__next__)
        self.number[b"\xff"]
        self.hashes = np.zeros(1, np.uint64)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        new = [xxhash.xxh3_64_intdigest(w, self.seed) for w in islice(self.number, len(self.hashes), None)]
        self.hashes = np.append(self.hashes, np.array(new, np.uint64))
        return at


class PhraseScan:
    """Counts, by hash, the phrases whose turn it is."""

    def __init__(self, starts: bytes, scan: int):
        self.starts, self.scan = np.frombuffer(starts, np.uint8).reshape(2, -1), scan
        self.vocabulary: dict[str, Vocabulary] = {}
        self.keys = [np.empty(0, np.uint64)]

    def add(self, lang: str, words: list[bytes], known: int) -> None:
        """Count the phrases of a slice of text that end behind its first ``known`` words."""
        vocabulary = self.vocabulary.setdefault(lang, Vocabulary(lang))
        at = vocabulary.numbers(words)
        hashes = vocabulary.hashes[at]
        if self.scan < SHARDS:
            self._keep(hashes[known:][at[known:] > 0], 1, np.uint8(0))
        begun = np.where(at > 0, self.starts[0][slots(hashes)], NEVER)
        start = np.maximum(begun[:-1], begun[1:])
        first = np.flatnonzero(start <= self.scan)
        pairs, start = pair_hashes(hashes[first], hashes[first + 1]), start[first]
        due = (start.astype(int) + SHARDS > self.scan) & (first + 1 >= known)
        self._keep(pairs[due], 2, start[due])
        begun = self.starts[1][slots(pairs)]
        start = np.where(first[1:] == first[:-1] + 1, np.maximum(begun[:-1], begun[1:]), NEVER)
        due = np.flatnonzero((start <= self.scan) & (start.astype(int) + SHARDS > self.scan) & (first[:-1] + 2 >= known))
        self._keep(triple_hashes(pairs[due], hashes[first[due] + 2]), 3, start[due])

    def _keep(self, hashes: np.ndarray, size: int, start: np.ndarray) -> None:
        self.keys.append(hashes & np.uint64(2**64 - 256) | np.uint64(size << SIZE) | start.astype(np.uint64))

    def counted(self, types: pa.Schema) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(self.keys), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], schema=types)


class PhraseNames:
    """Counts, by their words, phrases in slots that were found frequent, and all words."""

    def __init__(self, often: bytes):
        self.often = np.frombuffer(often, np.uint8).reshape(3, -1)
        self.vocabulary: dict[str, Vocabulary] = {}
        self.codes: dict[tuple[str, int], list[np.ndarray]] = {}
        self.words: dict[str, int] = {}

    def _frequent(self, size: int, hashes: np.ndarray) -> np.ndarray:
        slot = slots(hashes)
        return (self.often[size - 1][slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)

    def add(self, lang: str, words: list[bytes], known: int) -> None:
        """Count the phrases of a slice of text that end behind its first ``known`` words."""
        vocabulary = self.vocabulary.setdefault(lang, Vocabulary(lang))
        at = vocabulary.numbers(words)
        hashes = vocabulary.hashes[at]
        self.words[lang] = self.words.get(lang, 0) + int((at[known:] > 0).sum())
        single = self._frequent(1, hashes) & (at > 0)
        first = np.flatnonzero(single[:-1] & single[1:])
        pairs = pair_hashes(hashes[first], hashes[first + 1])
        frequent = self._frequent(2, pairs)
        first, pairs = first[frequent], pairs[frequent]
        joined = np.flatnonzero(first[1:] == first[:-1] + 1)
        triple = first[joined][self._frequent(3, triple_hashes(pairs[joined], hashes[first[joined] + 2]))]
        for size, begin in enumerate((np.flatnonzero(single), first, triple), 1):
            begin = begin[begin + size > known]
            code = at[begin]
            for k in range(1, size):
                code = code << ID_BITS | at[begin + k]
            self.codes.setdefault((lang, size), []).append(code)

    def counted(self, types: pa.Schema) -> pa.RecordBatch:
        parts = [([lang], [0], pa.array([b""]), [n]) for lang, n in self.words.items()]
        for (lang, size), codes in self.codes.items():
            code, times = np.unique(np.concatenate(codes), return_counts=True)
            words = pa.array(list(self.vocabulary[lang].number), pa.binary())
            each = [words.take(pa.array(code >> ID_BITS * k & (1 << ID_BITS) - 1)) for k in reversed(range(size))]
            parts.append(([lang] * len(code), [size] * len(code), pc.binary_join_element_wise(*each, pa.scalar(b" ", pa.binary())), times))
        columns = [pa.concat_arrays([pa.array(part[i], t.type) for part in parts]) if parts else pa.array([], t.type) for i, t in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, schema=types)


def pair_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a * MIX[0] + b * MIX[1]


def triple_hashes(pair: np.ndarray, third: np.ndarray) -> np.ndarray:
    return pair * MIX[2] + third


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _scored(frequent: DataFrame) -> DataFrame:
    """Phrases of several words with their worst cut."""
    times = frequent.select("lang", "phrase", C("n").alias("times"))
    phrases = frequent.filter("size > 1").select("lang", "size", "phrase", C("n").alias("a"), F.split("phrase", " ").alias("words"))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), C("size") - 1)))
    cut = cut.withColumn("head", F.array_join(F.slice("words", F.lit(1), C("k")), " "))
    cut = cut.withColumn("tail", F.array_join(F.slice("words", C("k") + 1, C("size") - C("k")), " "))
    for part, name in (("head", "l"), ("tail", "r")):
        cut = cut.join(times.withColumnsRenamed({"phrase": part, "times": name}), ["lang", part])
    score = F.expr("(CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) * CAST(1000000 AS DECIMAL(7,0))) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("lang", "size", "phrase", "a").agg(worst).select("lang", "size", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _uncovered(scored: DataFrame, frequent: DataFrame, covering: int) -> DataFrame:
    """Without the pairs that mostly occur in one longer phrase."""
    words = F.split("phrase", " ")
    pairs = F.array(*[F.array_join(F.slice(words, k, 2), " ") for k in (1, 2)])
    longer = frequent.filter("size = 3").select("lang", F.explode(pairs).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    covered = (C("size") == 2) & (100 * F.coalesce("longer", F.lit(0)) >= covering * C("a"))
    return scored.join(longer, ["lang", "phrase"], "left").filter(~covered).drop("longer")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """Each language's first phrases; a language's phrases are first ranked in parts, so that no task ranks them all."""
    parts = scored.count() // RANKED + 1
    order = [C("score").desc(), C("a").desc(), C("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    ahead = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(C("rank") <= top)
    return ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(C("rank") <= top)
