"""Packing tokenised documents into training sequences of equal cost."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rxflow.llm.texts import BATCH_ROWS, arrow_schema, text_rows
from rxflow.llm.tokens import text_encoder

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
BLOCK_TOKENS = 1 << 21  # tokens packed together by one task
QUADRATIC = 1 / 24_576  # attention's share of a token's cost per token before it, at a model width of 4096


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of at most ``capacity`` tokens.

    A document is the ids of its text (null: none) and ``end_id``.  A piece
    has its ids (little-endian unsigned 32-bit), its ``start`` in the
    document, its sequence and its ``offset`` there.  Every id lies in one
    piece.  Each task packs its documents in blocks as it reads them, so no
    rows are shuffled, and all sequences of a block are full: those that are
    shorter than ``capacity`` have a power of two of tokens and need no padding.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    types = arrow_schema(documents, SCHEMA)

    def run(batches):
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        names: list = []
        texts: list[bytes] = []

        def packed():
            pieces, used = pack([len(t) // 4 for t in texts], capacity)
            doc, start, length, place, offset = (c.tolist() for c in pieces)
            ids = [texts[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)]
            columns = [[names[d] for d in doc], start, length, ids, [len(texts[d]) // 4 for d in doc], [sequence + p for p in place], offset]
            return used, pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)

        size = 0
        for batch in batches:
            names += batch.column(0).to_pylist()
            texts += [ids + end for ids in encoder.encode([t or b"" for t in batch.column(1).to_pylist()])]
            size = sum(map(len, texts)) // 4
            if size >= BLOCK_TOKENS:
                used, rows = packed()
                yield rows
                sequence, names, texts = sequence + used, [], []
        if texts:
            yield packed()[1]

    return text_rows(documents).mapInArrow(run, SCHEMA)


def pack(tokens: list[int], capacity: int) -> tuple[np.ndarray, int]:
    """Place documents of so many tokens; returns rows (document, start, length, sequence, offset) and the sequence count.

    Documents go in descending order to the sequence of lowest cost with room
    for them.  A piece's cost is linear in its length plus attention's
    quadratic part.  A piece that fits nowhere is cut at the end of the
    cheapest sequence with any room.
    """
    sizes = np.array(tokens, np.int64)
    full, rest = np.divmod(sizes, capacity)
    whole = np.repeat(np.arange(len(sizes)), full)
    before = np.cumsum(full) - full
    starts = (np.arange(len(whole)) - np.repeat(before, full)) * capacity
    done = np.stack([whole, starts, np.full(len(whole), capacity), np.arange(len(whole)), np.zeros(len(whole), np.int64)])
    left = int(rest.sum())
    short = [1 << k for k in reversed(range((left % capacity).bit_length())) if left % capacity >> k & 1]
    room = np.array([capacity] * (left // capacity) + short, np.int64)
    size, cost, rows = room.copy(), np.zeros(len(room)), []
    for doc in np.argsort(-rest, kind="stable").tolist():
        start, length = int(full[doc]) * capacity, int(rest[doc])
        while length:
            fits = room >= length
            if not fits.any():
                fits = room > 0
            at = int(np.where(fits, cost, np.inf).argmin())
            part = min(length, int(room[at]))
            rows.append((doc, start, part, len(whole) + at, int(size[at] - room[at])))
            room[at] -= part
            cost[at] += part + QUADRATIC * part * part
            start, length = start + part, length - part
    return np.concatenate([done, np.array(rows, np.int64).reshape(-1, 5).T], axis=1), len(whole) + len(size)
