import math
import re
import zlib
from collections import Counter

import pytest

from rxflow.llm.context_tree import DEPTH, score_documents


def _stream(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [*words, "\n"], " ".join([*words, "\n"]).encode()


def _estimate(zeros, ones):
    p = 0.0
    for k in range(zeros):
        p += math.log((k + 0.5) / (k + 1))
    for k in range(ones):
        p += math.log((k + 0.5) / (zeros + k + 1))
    return p


class Tree:
    """Context-tree weighting node by node."""

    def __init__(self, streams):
        self.counts = Counter()
        for s in streams:
            padded = b"\n" * DEPTH + s
            for i in range(DEPTH, len(padded)):
                for depth in range(DEPTH + 1):
                    for level in range(8):
                        self.counts[padded[i - depth : i], 1 << level | padded[i] >> (8 - level), padded[i] >> (7 - level) & 1] += 1
        self.children = {}
        for context, node, _ in self.counts:
            if context:
                self.children.setdefault((context[1:], node), set()).add(context)
        self.known = {}

    def weighted(self, context, node):
        if (context, node) not in self.known:
            own = _estimate(self.counts[context, node, 0], self.counts[context, node, 1])
            if len(context) < DEPTH:
                deeper = sum(self.weighted(c, node) for c in self.children.get((context, node), ()))
                high = max(own, deeper)
                own = math.log(0.5) + high + math.log(math.exp(own - high) + math.exp(deeper - high))
            self.known[context, node] = own
        return self.known[context, node]

    def chance(self, before, node, bit, depth=0):
        context = before[len(before) - depth :]
        zeros, ones = self.counts[context, node, 0], self.counts[context, node, 1]
        own = ((ones if bit else zeros) + 0.5) / (zeros + ones + 1)
        longer = before[len(before) - depth - 1 :]
        if depth == DEPTH or not self.counts[longer, node, 0] + self.counts[longer, node, 1]:
            return own
        stop = math.exp(math.log(0.5) + _estimate(zeros, ones) - self.weighted(context, node))
        return stop * own + (1 - stop) * self.chance(before, node, bit, depth + 1)

    def score(self, stream):
        padded = b"\n" * DEPTH + stream
        return sum(
            math.log10(self.chance(padded[i - DEPTH : i], 1 << k | padded[i] >> (8 - k), padded[i] >> (7 - k) & 1))
            for i in range(DEPTH, len(padded))
            for k in range(8)
        )


def _check(spark, texts):
    rows = [(i, t, 1.0) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)).collect()}
    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 == 2}
    streams = [_stream(t) for t in texts]
    counts = Counter(w for i, (words, _) in enumerate(streams) if i not in held for w in words)
    total, kinds = sum(counts.values()), len(counts)
    tree = Tree([s for i, (_, s) in enumerate(streams) if i not in held])
    for i, (words, stream) in enumerate(streams):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
        assert r.score == pytest.approx(tree.score(stream), rel=1e-4)
        assert r.bits_per_byte == pytest.approx(-r.score * math.log2(10) / len(stream))


TEXTS = [None, "", "The the THE", *[f"word{i % 5} is é number {i * i}" for i in range(25)], "zzzz qqqq", "ab " * 300]


def test_scores_follow_the_definition(spark):
    _check(spark, TEXTS)


def test_rare_entries_score_the_same(spark, monkeypatch):
    monkeypatch.setattr("rxflow.llm.context_tree.COMMON_WORDS", 30)
    monkeypatch.setattr("rxflow.llm.context_tree.COMMON_GRAMS", 50)
    _check(spark, TEXTS)


def test_model_predicts_held_out_texts_better_than_word_counts(spark, data_root):
    scores = score_documents(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")).filter("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert scores[0] > scores[1]


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_without_training_texts_nothing_is_known(spark):
    held = [i for i in range(60) if zlib.crc32(str(i).encode()) % 7 == 2]
    rows = score_documents(spark.createDataFrame([(i, "some words") for i in held], "doc_id long, text string")).collect()
    assert len(rows) == len(held) > 2
    assert {(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == {(3, 0, 0, 0.0)}
