"""Quality rules on repeated passages inside one text, found with a suffix array of its words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxflow.llm.texts import BATCH_ROWS, map_batches, text_rows

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3  # window of the n_repeat_words count
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """What a text may repeat; lengths are in words.

    ``min_repeat`` is the shortest repeated passage that counts as covered,
    ``max_covered`` the largest share of the words in such passages, and
    ``max_repeat`` the longest passage that may occur twice.  Texts under
    ``min_words`` words, or with more than ``max_windows`` of their words in
    repeated three-word windows, fail at once.
    """

    min_repeat: int = 5
    max_covered: float = 0.25
    max_repeat: int = 100
    min_words: int = 50
    max_windows: float = 0.5


def repetition_rules(documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per document with its counts and the verdict ``kept``.

    Words are runs of characters other than ASCII white space.  A null text
    has no words.  Equal texts get equal rows; the other columns of
    ``documents`` are not read.
    """

    def start():
        def step(batch):
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            return [batch.column(0), *measure(texts, limits)]

        return step

    return map_batches(text_rows(documents), start, SCHEMA)


def kept_documents(documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``documents`` that the rules keep, each judged by its own text, whatever its doc_id."""
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    at = documents.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(measure(texts, limits)[-1], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def measure(texts: list[bytes], limits: RepetitionLimits) -> list[np.ndarray]:
    """The columns of ``SCHEMA`` after the id, for a batch of texts."""
    words = [t.split() for t in texts]
    n = np.array([len(w) for w in words], np.int64)
    chars = [len("".join(t.decode("utf-8", "replace").split(" "))) for t in (b" ".join(w) for w in words)]
    symbols = [sum(t.count(SYMBOLS[i : i + 1]) for i in range(len(SYMBOLS))) for t in texts]
    repeated_lines = [_repeated_lines(t) for t in texts]
    windows, covered, longest = repeats(words, n, (REPEAT_WORDS, limits.min_repeat))
    failed = (n < limits.min_words) | (windows > limits.max_windows * n)
    kept = ~failed & (covered <= limits.max_covered * n) & (longest <= limits.max_repeat)
    return [n, chars, symbols, repeated_lines, windows, covered, longest, failed, kept]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repeats(words: list[list[bytes]], n: np.ndarray, lengths: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Per text: words in repeated passages of at least each of ``lengths`` words, and the longest repeat."""
    total = int(n.sum())
    if not total:
        none = np.zeros(len(n), np.int64)
        return none, none, none
    owner = np.repeat(np.arange(len(n)), n)
    hashes = np.fromiter((hash(w) for text in words for w in text), np.int64, total).view(np.uint64)
    # A word counts as another symbol in each text, so no repeat runs from one text into another.
    symbols = hashes * np.uint64(0x9E3779B97F4A7C15) + owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    order, ranks = suffix_array(symbols)
    reach = repeat_lengths(order, ranks, min(lengths))
    first = np.concatenate([[0], np.cumsum(n)])
    result = []
    for least in lengths:
        at = np.flatnonzero(reach >= least)
        ends = np.zeros(total + 1, np.int64)
        np.add.at(ends, at, 1)
        np.add.at(ends, at + reach[at], -1)
        spans = np.concatenate([[0], np.cumsum(np.cumsum(ends[:-1]) > 0)])
        result.append(spans[first[1:]] - spans[first[:-1]])
    longest = np.zeros(len(n), np.int64)
    np.maximum.at(longest, owner, reach)
    return *result, longest


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and for each power of two the ranks of the blocks of so many symbols.

    Prefix doubling: suffixes whose rank is already unique are not sorted again.
    """
    total = len(symbols)
    order = np.argsort(symbols)
    fresh = np.concatenate([[True], symbols[order][1:] != symbols[order][:-1]])
    slots = np.maximum.accumulate(np.where(fresh, np.arange(total), 0))
    rank = np.empty(total, np.int64)
    rank[order] = slots
    levels, step = [rank.astype(np.int32)], 1
    tied = _tied(fresh)
    active = order[tied]
    while len(active):
        ahead = active + step
        following = np.where(ahead < total, rank[np.minimum(ahead, total - 1)] + 1, 0)
        keys = rank[active] * (total + 1) + following
        by = np.argsort(keys, kind="stable")
        active, keys = active[by], keys[by]
        group = keys // (total + 1)
        places = np.arange(len(active))
        head = np.concatenate([[True], group[1:] != group[:-1]])
        slot = group + places - np.maximum.accumulate(np.where(head, places, 0))
        order[slot] = active
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank = rank.copy()
        rank[active] = slot[np.maximum.accumulate(np.where(fresh, places, 0))]
        levels.append(rank.astype(np.int32))
        active = active[_tied(fresh)]
        step *= 2
    return order, levels


def _tied(fresh: np.ndarray) -> np.ndarray:
    """Which sorted entries share their group with another, given where groups begin."""
    return ~(fresh & np.concatenate([fresh[1:], [True]]))


def repeat_lengths(order: np.ndarray, levels: list[np.ndarray], least: int) -> np.ndarray:
    """For each position the longest passage starting there that also starts elsewhere (0 below ``least``).

    Neighbours in the suffix array share the longest prefixes; their common
    length is read off the block ranks, from long blocks to short ones.
    """
    total = len(order)
    floor = levels[min(least.bit_length() - 1, len(levels) - 1)]
    pairs = np.flatnonzero(floor[order[1:]] == floor[order[:-1]])
    a, b = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < total
        x, y = np.minimum(x, total - 1), np.minimum(y, total - 1)
        common += (inside & (levels[power][x] == levels[power][y])) << power
    common[common < least] = 0
    reach = np.zeros(total, np.int64)
    np.maximum.at(reach, a, common)
    np.maximum.at(reach, b, common)
    return reach
