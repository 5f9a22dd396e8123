"""Token ids in files of fixed-width bits, in document order, with random access by position."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxflow.llm.texts import BATCH_ROWS, arrow_schema, text_rows
from rxflow.llm.tokens import text_encoder

C = F.col
BLOCK_IDS = 1 << 18
BLOCKS = "slice int, first long, width int, lowest long, highest long, doc_ids array<long>, ends array<long>, bits binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(documents: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Write the ids of every text (null: none), each followed by ``end_id``, in ascending doc_id order.

    A file holds one range of doc_ids as rows of blocks.  A block packs the
    ids of whole documents, each id in the fewest bits that hold the
    tokenizer's vocabulary.  ``first`` is the block's position in its file and
    ``ends`` are the documents' ends in the block, so any document can be
    unpacked alone, and row-group statistics lead to any doc_id or position.  Rows with
    one doc_id follow each other in the order of their texts.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    types = arrow_schema(documents, BLOCKS)

    def run(batches):
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        width = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        first, names, texts = 0, [], []

        def block():
            ends = np.cumsum([len(t) // 4 for t in texts])
            bits = pack_bits(np.frombuffer(b"".join(texts), "<u4"), width)
            named = [n for n in names if n is not None]  # in ascending order
            row = [[TaskContext.get().partitionId()], [first], [width], named[:1] or [None], named[-1:] or [None], [names], [ends], [bits]]
            return int(ends[-1]), pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(row, types)], schema=types)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode([t or b"" for t in batch.column(1).to_pylist()])):
                names.append(doc_id)
                texts.append(ids + end)
                size = size + len(ids) // 4 + 1 if len(texts) > 1 else len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    used, row = block()
                    yield row
                    first, names, texts = first + used, [], []
        if texts:
            yield block()[1]

    ordered = text_rows(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def _offsets(blocks: DataFrame) -> DataFrame:
    """(slice, before, size) of every file: the ids in the files before it, and its own."""
    sizes = blocks.groupBy("slice").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    # One row per file, so one task adds them up and every task can hold them.
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"), "size")


def read_positions(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """(start, ids) of the ids from position ``start`` up to, not with, ``stop``: a row for each block that holds some.

    Only the files that the range touches are read, and only its bits are unpacked.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    touched = _offsets(blocks).filter((C("before") < stop) & (C("before") + C("size") > start))
    low, high = touched.agg(F.min("slice"), F.max("slice")).first()
    begin = C("before") + C("first")
    placed = blocks.filter(C("slice").between(low, high)).join(F.broadcast(touched), "slice")
    placed = placed.filter((begin < stop) & (begin + F.element_at("ends", -1) > start))
    schema = "start long, ids binary"
    types = arrow_schema(blocks, schema)

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                begin, width, size, bits = (c[row].as_py() for c in batch.columns)
                a, b = max(start - begin, 0), min(stop - begin, size)
                eight = a // 8  # eight ids fill whole bytes
                part = np.frombuffer(bits, np.uint8)[eight * width : -(-b // 8) * width]
                ids = unpack_bits(part, width, b - 8 * eight)[a - 8 * eight :]
                yield pa.RecordBatch.from_arrays([pa.array([begin + a]), pa.array([ids.tobytes()])], schema=types)

    return placed.select(begin, "width", F.element_at("ends", -1), "bits").mapInArrow(run, schema)


def read_tokens(spark: SparkSession, path: str, lowest: int | None = None, highest: int | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the ids of all documents before it.

    With ``lowest`` and ``highest``, only documents with a doc_id from one to
    the other are read, from the blocks that hold them.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    offsets = _offsets(blocks).drop("size")
    if lowest is not None and highest is not None:
        blocks = blocks.filter((C("lowest") <= highest) & (C("highest") >= lowest))
    placed = blocks.join(F.broadcast(offsets), "slice").select(
        (C("before") + C("first")).alias("start"), "width", "doc_ids", "ends", "bits"
    )
    types = arrow_schema(blocks, DOCUMENTS)

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                start, width, names, ends, bits = (c[row].as_py() for c in batch.columns)
                ids = unpack_bits(np.frombuffer(bits, np.uint8), width, ends[-1]).tobytes()
                begins = [0, *ends[:-1]]
                columns = [names, [start + b for b in begins], [e - b for b, e in zip(begins, ends)], [ids[4 * b : 4 * e] for b, e in zip(begins, ends)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)

    documents = placed.mapInArrow(run, DOCUMENTS)
    return documents if lowest is None or highest is None else documents.filter(C("doc_id").between(lowest, highest))


def _overlaps(width: int):
    """(id, byte, shift) for eight ids of ``width`` bits, which fill ``width`` bytes."""
    for k in range(8):
        for byte in range(k * width // 8, ((k + 1) * width - 1) // 8 + 1):
            yield k, byte, k * width - 8 * byte


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, lowest bit first, filled up to a multiple of eight ids."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint32)
    eights.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(eights), width), np.uint8)
    for k, byte, shift in _overlaps(width):
        packed[:, byte] |= (eights[:, k] << shift if shift >= 0 else eights[:, k] >> -shift).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(packed: np.ndarray, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bits; any multiple of ``width`` bytes is a place to begin."""
    rows = packed.reshape(-1, width).astype(np.uint32)
    eights = np.zeros((len(rows), 8), np.uint32)
    for k, byte, shift in _overlaps(width):
        eights[:, k] |= rows[:, byte] >> shift if shift >= 0 else rows[:, byte] << -shift
    return (eights & np.uint32((1 << width) - 1)).reshape(-1)[:count]
