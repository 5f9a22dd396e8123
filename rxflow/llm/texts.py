"""Streaming texts through Arrow batches, one bounded batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.session import new_work_dir

# Texts handed to Python at once.  Spark also bounds a batch's bytes.
BATCH_ROWS = "1000"
ROW = "__row"  # the column of row numbers


def text_rows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only (id, text as UTF-8 bytes), so that other columns, whatever their names, play no part."""
    return df.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))


def numbered_rows(documents: DataFrame, job: str) -> DataFrame:
    """``documents`` with a number for every row in the column ``ROW``, as written below the shared work folder.

    Ids may be null or repeat; results found for a row are joined to it by
    this number.  It is stored, so that reading again never deals new ones.
    """
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, job)}/rows"
    documents.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def scanned_rows(table: DataFrame, job: str) -> DataFrame:
    """A table as read from its files, with a number for every row in the column ``ROW``.

    The number is made of the file's place and the row's place in it, so it is
    the same whenever the files are read, and no copy is needed.  Rows that
    do not come straight from files are written first.
    """
    try:
        placed = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
    except AnalysisException:
        return numbered_rows(table, job)
    files = placed.select("__file").distinct().withColumn("__number", F.row_number().over(Window.orderBy("__file")).cast("long"))
    # One short row for each file.
    row = F.shiftleft("__number", 40) + F.col("__place")
    return placed.join(F.broadcast(files), "__file").select(*[placed[c] for c in table.columns], row.alias(ROW))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def map_batches(df: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Run ``start()`` once per task and the function it returns on every record batch.

    That function takes a ``pyarrow.RecordBatch`` and returns the columns of
    ``schema`` as one list or array each.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    types = arrow_schema(df, schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            if batch.num_rows:
                columns = step(batch)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t.type) for c, t in zip(columns, types, strict=True)],
                    schema=types,
                )

    return df.mapInArrow(run, schema)


def arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    """The Arrow form of a DDL schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def group_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Where groups of equal ``keys`` begin in sorted rows."""
    fresh = np.zeros(rows.num_rows, bool)
    fresh[:1] = True
    for key in keys:
        values = rows[key].to_numpy()
        fresh[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(fresh)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], size: int) -> Iterator[pa.Table]:
    """Tables of at least ``size`` sorted rows (the last: fewer) that never split a group of equal ``keys``."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= size:
            table = pa.Table.from_batches(held).combine_chunks()
            last = int(group_starts(table, keys)[-1])
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
            rows = table.num_rows - last
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()
