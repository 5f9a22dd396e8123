"""Type 2 and type 1 dimensions.

``replay_extracts`` builds a whole type 2 history from every nightly extract
in one pass: rows are keyed by natural key and ordered by extract, so a
version opens where a key first appears, reappears after a gap, or changes
its tracked values, and closes at the next extract where it is missing or
changed.  Each key has at most one row per extract, so the window groups are
bounded by the number of extracts whatever the skew of the data.

``merge_extract`` is the nightly incremental step: one extract merged into
the stored dimension with a full outer join on current rows.  Folding it over
the extracts gives the same table as ``replay_extracts``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.functions.ids import surrogate_key

C = F.col


@dataclass(frozen=True)
class Dimension:
    name: str
    source_key: str  # key column in the extract
    natural_key: str  # key column in the dimension
    surrogate: str
    tracked: tuple[str, ...]
    renames: dict[str, str]  # extract column -> dimension column

    def attr(self, source_col: str) -> str:
        return self.renames.get(source_col, source_col)

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, self.natural_key, *[self.attr(c) for c in self.tracked], "valid_from", "valid_to", "is_current"]


SUPPLIER = Dimension("supplier", "supplier_id", "supplier_id", "supplier_key", ("name", "gstin"), {})
PRODUCT = Dimension(
    "product",
    "product_id",
    "product_id",
    "product_key",
    ("supplier_id", "brand_name", "generic_name", "form_factor", "hsn_code"),
    {},
)
WAREHOUSE = Dimension(
    "warehouse", "location_id", "warehouse_id", "warehouse_key", ("name", "temperature_range"), {}
)

DIMENSIONS = {d.name: d for d in (SUPPLIER, PRODUCT, WAREHOUSE)}


def _fingerprint(cols: list[Column]) -> Column:
    """Tracked values compared with NULL equal to ''."""
    return F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def _extract_calendar(extracts: DataFrame, date_col: str) -> DataFrame:
    """(extract date, its index, the next extract's date): one row per night.

    Bounded by the number of nights, so it is safe to broadcast.
    """
    dates = extracts.select(C(date_col).alias("__d")).distinct()
    w = Window.orderBy("__d")
    return dates.select(
        "__d",
        F.row_number().over(w).alias("__idx"),
        F.lead("__d").over(w).alias("__next_d"),
    )


def replay_extracts(extracts: DataFrame, dim: Dimension, date_col: str = "extract_date") -> DataFrame:
    """The type 2 history after applying every extract in date order, from empty.

    Opened versions store the extract's values as they are; tracked values are
    compared with NULL equal to ''.  valid_from / valid_to are extract dates at
    00:00 UTC.  The surrogate key hashes natural key and valid_from.
    """
    key = dim.source_key
    calendar = F.broadcast(_extract_calendar(extracts, date_col))
    rows = extracts.select(key, *dim.tracked, date_col).join(calendar, C(date_col) == C("__d"), "inner")
    by_key = Window.partitionBy(key).orderBy("__idx")
    fp = _fingerprint([C(c) for c in dim.tracked])
    rows = rows.withColumn("__fp", fp)
    opens = (
        F.lag("__idx").over(by_key).isNull()
        | (F.lag("__idx").over(by_key) != C("__idx") - 1)
        | (F.lag("__fp").over(by_key) != C("__fp"))
    )
    rows = rows.withColumn("__opens", opens.cast("int"))
    rows = rows.withColumn("__version", F.sum("__opens").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    firsts = [F.min_by(C(c), C("__idx")).alias(dim.attr(c)) for c in dim.tracked]
    versions = rows.groupBy(key, "__version").agg(
        F.min("__d").alias("__from"),
        F.max_by(C("__next_d"), C("__idx")).alias("__to"),
        *firsts,
    )
    valid_from = F.to_timestamp(C("__from"))
    valid_to = F.to_timestamp(C("__to"))
    return versions.select(
        surrogate_key(C(key), F.date_format(valid_from, "yyyy-MM-dd'T'HH:mm:ss")).alias(dim.surrogate),
        C(key).alias(dim.natural_key),
        *[C(dim.attr(c)) for c in dim.tracked],
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def affected_per_extract(history: DataFrame, extracts: DataFrame, date_col: str = "extract_date") -> DataFrame:
    """Versions closed plus versions opened at each extract date."""
    stamps = history.select(F.to_date("valid_from").alias("__d"), F.lit(1).alias("__n")).unionByName(
        history.filter(C("valid_to").isNotNull()).select(F.to_date("valid_to").alias("__d"), F.lit(1).alias("__n"))
    )
    dates = extracts.select(C(date_col).alias("__d")).distinct()
    counts = stamps.groupBy("__d").agg(F.count("__n").alias("affected"))
    return (
        dates.join(counts, "__d", "left")
        .select(C("__d").alias("extract_date"), F.coalesce(C("affected"), F.lit(0)).cast("bigint").alias("affected"))
    )


def merge_extract(dimension: DataFrame | None, extract: DataFrame, dim: Dimension, as_of) -> tuple[DataFrame, DataFrame]:
    """Merge one full extract into a stored dimension (the nightly step).

    Current rows are full-outer-joined with the extract on the natural key:
    unchanged keys are kept, vanished or changed keys are closed at as_of,
    new or changed keys open a version from as_of.  Returns the next
    dimension table and a one-row frame with the affected count (closed +
    opened).
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    src = extract.select(
        C(dim.source_key).alias(dim.natural_key), *[C(c).alias(dim.attr(c)) for c in dim.tracked]
    ).withColumn("__fp", _fingerprint([C(dim.attr(c)) for c in dim.tracked]))
    if dimension is None:
        dimension = extract.sparkSession.createDataFrame([], _empty_schema(dim))
    history = dimension.filter(~C("is_current"))
    current = dimension.filter(C("is_current")).withColumn(
        "__fp_old", _fingerprint([C(dim.attr(c)) for c in dim.tracked])
    )
    nk = dim.natural_key
    joined = current.alias("o").join(src.alias("n"), C(f"o.{nk}") == C(f"n.{nk}"), "full_outer")
    in_old, in_new = C(f"o.{nk}").isNotNull(), C(f"n.{nk}").isNotNull()
    changed = in_old & in_new & (C("o.__fp_old") != C("n.__fp"))
    kept = joined.filter(in_old & in_new & ~changed).select(*[C(f"o.{c}") for c in dim.columns])
    closed = joined.filter(in_old & (~in_new | changed)).select(
        *[C(f"o.{c}") for c in dim.columns if c not in ("valid_to", "is_current")],
        as_of_ts.alias("valid_to"),
        F.lit(False).alias("is_current"),
    )
    opened = joined.filter(in_new & (~in_old | changed)).select(
        surrogate_key(C(f"n.{nk}"), F.date_format(as_of_ts, "yyyy-MM-dd'T'HH:mm:ss")).alias(dim.surrogate),
        C(f"n.{nk}").alias(nk),
        *[C(f"n.{dim.attr(c)}") for c in dim.tracked],
        as_of_ts.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    changes = closed.select(F.lit(1).alias("__n")).unionByName(opened.select(F.lit(1).alias("__n")))
    affected = changes.agg(F.count(F.lit(1)).alias("affected"))
    return history.select(*dim.columns).unionByName(kept).unionByName(closed).unionByName(opened), affected


def _empty_schema(dim: Dimension) -> str:
    attrs = ", ".join(f"{dim.attr(c)} string" for c in dim.tracked)
    return (
        f"{dim.surrogate} bigint, {dim.natural_key} string, {attrs}, "
        "valid_from timestamp, valid_to timestamp, is_current boolean"
    )


def current_versions(history: DataFrame, dim: Dimension) -> DataFrame:
    """Current rows without validity columns."""
    return history.filter(C("is_current")).select(dim.surrogate, dim.natural_key, *[dim.attr(c) for c in dim.tracked])


def customer_type_members(staged_sales: DataFrame, existing: DataFrame | None, as_of) -> DataFrame:
    """Type 1 customer dimension: one member per distinct non-null customer type.

    Known members keep their row and get the new ``updated_at``; members never
    disappear.  Text is compared exactly.
    """
    seen = staged_sales.filter(C("customer_type").isNotNull()).select(C("customer_type").alias("customer_type_id")).distinct()
    if existing is not None:
        seen = seen.unionByName(existing.select("customer_type_id")).distinct()
    return seen.select(
        C("customer_type_id"),
        C("customer_type_id").alias("customer_name"),
        C("customer_type_id").alias("customer_type"),
        F.lit(as_of).cast("timestamp").alias("updated_at"),
    )
