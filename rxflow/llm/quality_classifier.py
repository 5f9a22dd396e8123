"""A text quality classifier learned from trusted positives and unlabelled text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.texts import BATCH_ROWS, map_batches, text_rows

C = F.col
SAMPLE = 10_000  # trusted documents learned from at most, and as many unlabelled ones
ROUNDS = 300  # steps of gradient descent
RATE = 0.05
WEIGHT_DECAY = 1e-4

# What a byte is in character pairs: visible ASCII signs stand for themselves, letters and digits for their kind.
KINDS = np.full(256, 0, np.int64)
SIGNS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
for kind, members in enumerate([range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), [0x20, 0x09], range(0x0A, 0x0E), *[[b] for b in SIGNS]], 1):
    KINDS[list(members)] = kind
PAIRS = int(KINDS.max()) + 1
FEATURES = 256 + PAIRS * PAIRS + 3


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score, predicted) for every document: how likely it is of quality, from 0 to 1.

    ``labels`` has (doc_id, quality), 1 for good texts.  Rows of either table
    for which ``held_out``, a condition on doc_id, is true are not learned
    from.  At most ``sample`` good texts and as many texts of any kind are
    learned from, those whose ids hash lowest.  The share of good texts is
    estimated from all other labels.  Only the text is an input: null texts
    count as empty, documents without an id are scored like all others, and
    one of the rows that repeat an id is learned from.  If nothing good is
    known, every score is 0.5.
    """
    known = labels.filter(~held_out & C("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg((C("quality") == 1).cast("double"))).first()[0] or 0.0
    trusted = _lowest(known.filter("quality = 1").select("doc_id"), sample).withColumn("trusted", F.lit(True))
    others = _lowest(documents.filter(~held_out).select("doc_id"), sample).withColumn("trusted", F.lit(False))
    # Both samples are bounded, so the texts need not move to meet them.
    learned = text_rows(documents).join(F.broadcast(trusted.union(others)), "doc_id").groupBy("trusted", "doc_id").agg(F.min("text").alias("text"))
    model = _fit(learned.select("trusted", "text"), prior)

    def start():
        def step(batch):
            scores = model_scores(model, text_features(batch.column(1).to_pylist()))
            return [batch.column(0), scores, (scores >= 0.5).astype(np.int32)]

        return step

    return map_batches(text_rows(documents), start, "doc_id long, score double, predicted int")


def _lowest(ids: DataFrame, count: int) -> DataFrame:
    """The ids whose hashes are lowest: the same ones however the table is cut."""
    return ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)


def _fit(learned: DataFrame, prior: float) -> np.ndarray:
    """Weights fitted by one task to the bounded sample."""

    def features():
        return lambda batch: [batch.column(0), list(text_features(batch.column(1).to_pylist()))]

    def train(batches):
        kinds, rows = [np.empty(0, bool)], [np.empty((0, FEATURES), np.float32)]
        for batch in batches:
            kinds.append(batch.column(0).to_numpy(zero_copy_only=False))
            rows.append(batch.column(1).flatten().to_numpy().reshape(-1, FEATURES))
        trusted, values = np.concatenate(kinds), np.concatenate(rows)
        yield pa.RecordBatch.from_arrays([pa.array([fit(values[trusted], values[~trusted], prior).ravel()], pa.list_(pa.float64()))], ["model"])

    made = map_batches(learned, features, "trusted boolean, features array<float>")
    return np.array(made.coalesce(1).mapInArrow(train, "model array<double>").first()[0]).reshape(3, -1)


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """Of each text: shares of every byte and of pairs of character kinds, its size, and the shares of repeated lines and words."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        if text:
            codes = np.frombuffer(text, np.uint8)
            row[:256] = np.bincount(codes, minlength=256) / len(codes)
            kinds = KINDS[codes]
            row[256:-3] = np.bincount(kinds[:-1] * PAIRS + kinds[1:], minlength=PAIRS * PAIRS) / len(codes)
            lines, words = text.split(b"\n"), text.split()
            row[-3:] = np.log1p(len(text)), 1 - len(set(lines)) / len(lines), 1 - len(set(words)) / max(len(words), 1)
    np.sqrt(out[:, :-3], out=out[:, :-3])  # so that rare signs count
    return out


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Rows of centres, scales and weights (the last weight: a constant) of least non-negative unbiased risk.

    The risk of calling a bad text good can only be taken from unlabelled
    texts, less the part that good ones have in it.  Where that difference
    turns negative, the model has begun to learn single texts by heart, and
    the step goes the other way.
    """
    if not len(trusted) or not len(unlabelled):
        return np.concatenate([np.zeros((1, FEATURES + 1)), np.ones((1, FEATURES + 1)), np.zeros((1, FEATURES + 1))])
    centre, scale = unlabelled.mean(0, dtype=np.float64), unlabelled.std(0, dtype=np.float64)
    scale = np.where(scale > 1e-6, scale, np.inf)
    good, mixed = (np.append((x - centre) / scale, np.ones((len(x), 1)), 1).astype(np.float32) for x in (trusted, unlabelled))
    weights, mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for turn in range(1, ROUNDS + 1):
        of_good, of_mixed = good @ weights.astype(np.float32), mixed @ weights.astype(np.float32)
        bad_risk = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        slope = _sigmoid(of_mixed) @ mixed / len(mixed) - prior * (_sigmoid(of_good) @ good) / len(good)
        if bad_risk >= 0:
            slope -= prior * (_sigmoid(-of_good) @ good) / len(good)
        else:
            slope = -slope
        slope = slope + WEIGHT_DECAY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return np.stack([np.append(centre, 0), np.append(scale, 1), weights])


def model_scores(model: np.ndarray, features: np.ndarray) -> np.ndarray:
    centre, scale, weights = model
    return _sigmoid(((features - centre[:-1]) / scale[:-1]) @ weights[:-1] + weights[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
