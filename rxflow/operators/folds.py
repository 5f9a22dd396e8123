"""Ordered, stateful folds over keyed rows, distributed by key.

Some rules depend on everything that came before (a sale is rejected if an
earlier sale emptied the lot).  Such a fold is run as a sorted scan: rows are
hash-partitioned by the fold key, sorted within each partition by key and
order columns, and streamed through a small Python state machine per key
with ``mapInArrow``.  Memory per task is one key's state plus one Arrow
batch; no group is ever collected into a list, and keys spread over all
tasks.  A single key's history is inherently sequential and is read by one
task, but as a stream rather than as a materialised group.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def ship_package() -> None:
    """Serialise this package's code with the tasks that use it.

    Python workers then need no installed copy of the package; on a cluster
    shipping it with ``--py-files`` works as well.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


class Folder(Protocol):
    def step(self, row: dict[str, Any]) -> dict[str, Any] | None: ...


def ordered_fold(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    make_folder: Callable[[], Folder],
    schema: T.StructType,
) -> DataFrame:
    """Apply ``make_folder().step`` to each key's rows in order; one output row per returned dict."""
    ship_package()
    keys = list(key_cols)
    arrow_schema = to_arrow_schema(schema)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = None
        current = object()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                key = tuple(row[k] for k in keys)
                if key != current:
                    folder, current = make_folder(), key
                result = folder.step(row)
                if result is not None:
                    out.append({n: result.get(n) for n in names})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order_cols)
    return ordered.mapInArrow(run, schema)
