"""Event domains as data: payload schema, Silver rules, producer contract rules.

The three domains (inventory, procurement, sales) share one parser and one
validator; a domain only declares its payload fields, its event types and
its two rule lists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxflow.functions.rules import Rule, codes, missing_number, missing_text
from rxflow.functions.times import iso_utc_text, parse_instant, parse_iso_date
from rxflow.sources.tables import BRONZE_COLUMNS

C = F.col


@dataclass(frozen=True)
class Domain:
    name: str
    topic: str
    event_types: tuple[str, ...]
    payload: T.StructType
    # payload field -> Silver column name, for fields that are renamed
    renames: dict[str, str] = field(default_factory=dict)
    # payload fields parsed from text to a date
    date_fields: tuple[str, ...] = ()
    silver_rules: Callable[[], list[Rule]] = lambda: []
    contract_rules: Callable[[], list[Rule]] = lambda: []
    # payload field whose value keys the topic's broker messages ('' when absent)
    key_field: str = ""

    @property
    def payload_columns(self) -> list[str]:
        return [self.renames.get(f.name, f.name) for f in self.payload.fields]

    @property
    def silver_columns(self) -> list[str]:
        return (
            ["event_id", "event_type", "event_time", "producer", "schema_version"]
            + self.payload_columns
            + ["event_date", "raw_event", "kafka_key"]
            + ["source_topic", "source_partition", "source_offset", "source_kafka_timestamp"]
        )

    @property
    def staging_columns(self) -> list[str]:
        return (
            ["event_id", "event_type", "event_time", "event_date", "producer", "schema_version"]
            + self.payload_columns
            + ["source_topic", "source_partition", "source_offset", "source_kafka_timestamp"]
        )


# Naming a corrupt-record field makes Spark leave every field of an
# unparseable (e.g. truncated) document null, while a mistyped value only
# nulls its own field.
CORRUPT_FIELD = "__unparsed"
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_FIELD}


def _envelope_schema(payload: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("event_id", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("event_time", T.StringType()),
            T.StructField("producer", T.StringType()),
            T.StructField("schema_version", T.IntegerType()),
            T.StructField("payload", payload),
            T.StructField(CORRUPT_FIELD, T.StringType()),
        ]
    )


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def _fields(spec: str) -> T.StructType:
    """'name type, name type' with the few flat types payloads use."""
    out = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        out.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(out)


# --- Silver rules (null conditions pass; empty text is not missing) ---------

STOCK_TYPES = ("STOCK_RECEIVED", "STOCK_SOLD", "STOCK_ADJUSTED", "STOCK_EXPIRED")
PO_TYPES = ("PO_CREATED", "PO_APPROVED", "PO_RECEIVED", "PO_CANCELLED")
SALE_TYPES = ("SALE_CREATED", "SALE_CANCELLED")
TRIGGER_REASONS = ("AUTO_REORDER", "MANUAL")
CUSTOMER_TYPES = ("RETAIL", "HOSPITAL", "DISTRIBUTOR")
CURRENCIES = ("INR", "USD", "EUR", "GBP")


def _envelope_rules(types: tuple[str, ...]) -> list[Rule]:
    return [
        ("missing_event_id", C("event_id").isNull()),
        ("missing_event_type", C("event_type").isNull()),
        ("invalid_event_time", C("event_time").isNull()),
        ("missing_producer", C("producer").isNull()),
        ("unsupported_event_type", ~C("event_type").isin(*types)),
    ]


def _is(t: str) -> Column:
    return C("event_type") == F.lit(t)


def _inventory_silver_rules() -> list[Rule]:
    qty = C("quantity_delta")
    return _envelope_rules(STOCK_TYPES) + [
        ("missing_product_id", C("product_id").isNull()),
        ("missing_warehouse_id", C("warehouse_id").isNull()),
        ("missing_batch_number", C("batch_number").isNull()),
        ("missing_quantity_delta", qty.isNull()),
        (
            "missing_expiry_date",
            C("event_type").isin("STOCK_RECEIVED", "STOCK_SOLD", "STOCK_EXPIRED") & C("expiry_date").isNull(),
        ),
        ("received_quantity_must_be_positive", _is("STOCK_RECEIVED") & (qty <= 0)),
        ("decrement_event_must_be_negative", C("event_type").isin("STOCK_SOLD", "STOCK_EXPIRED") & (qty >= 0)),
        ("adjustment_quantity_must_be_non_zero", _is("STOCK_ADJUSTED") & (qty == 0)),
        ("missing_adjustment_reason", _is("STOCK_ADJUSTED") & C("adjustment_reason").isNull()),
        ("missing_sale_id", _is("STOCK_SOLD") & C("sale_id").isNull()),
    ]


def _procurement_silver_rules() -> list[Rule]:
    created, approved, received, cancelled = (_is(t) for t in PO_TYPES)
    return _envelope_rules(PO_TYPES) + [
        ("po_created_missing_po_id", created & C("po_id").isNull()),
        ("po_created_missing_product_id", created & C("product_id").isNull()),
        ("po_created_invalid_ordered_quantity", created & (C("ordered_quantity").isNull() | (C("ordered_quantity") <= 0))),
        ("po_created_missing_supplier_id", created & C("supplier_id").isNull()),
        ("po_created_invalid_trigger_reason", created & ~C("trigger_reason").isin(*TRIGGER_REASONS)),
        ("po_approved_missing_po_id", approved & C("po_id").isNull()),
        ("po_approved_missing_approved_by", approved & C("approved_by").isNull()),
        ("po_received_missing_po_id", received & C("po_id").isNull()),
        ("po_received_missing_product_id", received & C("product_id").isNull()),
        (
            "po_received_invalid_received_quantity",
            received & (C("received_quantity").isNull() | (C("received_quantity") <= 0)),
        ),
        ("po_received_missing_warehouse_id", received & C("warehouse_id").isNull()),
        ("po_cancelled_missing_po_id", cancelled & C("po_id").isNull()),
        ("po_cancelled_missing_reason", cancelled & C("reason").isNull()),
    ]


def _sales_silver_rules() -> list[Rule]:
    created, cancelled = _is("SALE_CREATED"), _is("SALE_CANCELLED")
    return _envelope_rules(SALE_TYPES) + [
        ("missing_sale_id", C("sale_id").isNull()),
        ("missing_product_id", C("product_id").isNull()),
        ("missing_warehouse_id", C("warehouse_id").isNull()),
        ("quantity_must_be_positive", C("quantity").isNull() | (C("quantity") <= 0)),
        ("sale_created_missing_unit_price", created & C("unit_price").isNull()),
        ("sale_created_unit_price_must_be_positive", created & (C("unit_price") <= 0)),
        ("sale_created_missing_currency", created & C("currency").isNull()),
        ("sale_created_invalid_customer_type", created & ~C("customer_type").isin(*CUSTOMER_TYPES)),
        ("sale_cancelled_missing_original_event_id", cancelled & C("original_event_id").isNull()),
    ]


# --- Producer contract rules (null, '' and zero count as missing) ----------
#
# The contract stops after ``unsupported_event_type``; the rules below are
# guarded by ``supported`` so they cannot fire for unknown types.  The stock
# contract also stops after a missing quantity, hence ``has_qty`` guards.


def _contract_envelope(types: tuple[str, ...]) -> list[Rule]:
    return [
        ("missing_event_id", missing_text(C("event_id"))),
        ("missing_event_type", missing_text(C("event_type"))),
        ("missing_event_time", C("event_time").isNull()),
        ("missing_producer", missing_text(C("producer"))),
        ("missing_schema_version", missing_number(C("schema_version"))),
        ("unsupported_schema_version", C("schema_version").isNotNull() & (C("schema_version") != 1)),
        ("unsupported_event_type", C("event_type").isNull() | ~C("event_type").isin(*types)),
    ]


def _present_text(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def _inventory_contract_rules() -> list[Rule]:
    supported = C("event_type").isin(*STOCK_TYPES)
    qty = C("quantity_delta")
    has_qty = supported & qty.isNotNull()
    dated = C("event_type").isin("STOCK_RECEIVED", "STOCK_SOLD", "STOCK_EXPIRED")
    return _contract_envelope(STOCK_TYPES) + [
        ("missing_payload_product_id", supported & missing_text(C("product_id"))),
        ("missing_payload_warehouse_id", supported & missing_text(C("warehouse_id"))),
        ("missing_payload_batch_number", supported & missing_text(C("batch_number"))),
        ("missing_payload_expiry_date", supported & dated & C("expiry_date").isNull()),
        ("missing_payload_sale_id", _is("STOCK_SOLD") & missing_text(C("sale_id"))),
        ("missing_payload_reason", _is("STOCK_ADJUSTED") & missing_text(C("adjustment_reason"))),
        ("missing_payload_quantity_delta", supported & qty.isNull()),
        (
            "invalid_quantity_sign",
            has_qty
            & (
                (_is("STOCK_RECEIVED") & (qty <= 0))
                | (C("event_type").isin("STOCK_SOLD", "STOCK_EXPIRED") & (qty >= 0))
            ),
        ),
        ("invalid_quantity_zero", has_qty & _is("STOCK_ADJUSTED") & (qty == 0)),
    ]


def _procurement_contract_rules() -> list[Rule]:
    created, approved, received, cancelled = (_is(t) for t in PO_TYPES)
    return _contract_envelope(PO_TYPES) + [
        ("missing_payload_po_id", C("event_type").isin(*PO_TYPES) & missing_text(C("po_id"))),
        ("missing_payload_product_id", (created | received) & missing_text(C("product_id"))),
        ("missing_payload_ordered_quantity", created & missing_number(C("ordered_quantity"))),
        ("missing_payload_supplier_id", created & missing_text(C("supplier_id"))),
        ("missing_payload_trigger_reason", created & missing_text(C("trigger_reason"))),
        ("missing_payload_approved_by", approved & missing_text(C("approved_by"))),
        ("missing_payload_received_quantity", received & missing_number(C("received_quantity"))),
        ("missing_payload_warehouse_id", received & missing_text(C("warehouse_id"))),
        ("missing_payload_reason", cancelled & missing_text(C("reason"))),
        ("ordered_quantity_must_be_positive", created & (C("ordered_quantity") <= 0)),
        (
            "invalid_trigger_reason",
            created & _present_text(C("trigger_reason")) & ~C("trigger_reason").isin(*TRIGGER_REASONS),
        ),
        ("received_quantity_must_be_positive", received & (C("received_quantity") <= 0)),
    ]


def _sales_contract_rules() -> list[Rule]:
    created, cancelled = _is("SALE_CREATED"), _is("SALE_CANCELLED")
    supported = C("event_type").isin(*SALE_TYPES)
    return _contract_envelope(SALE_TYPES) + [
        ("missing_payload_sale_id", supported & missing_text(C("sale_id"))),
        ("missing_payload_product_id", supported & missing_text(C("product_id"))),
        ("missing_payload_warehouse_id", supported & missing_text(C("warehouse_id"))),
        ("missing_payload_quantity", supported & missing_number(C("quantity"))),
        ("missing_payload_unit_price", created & C("unit_price").isNull()),
        ("missing_payload_currency", created & missing_text(C("currency"))),
        ("missing_payload_customer_type", created & missing_text(C("customer_type"))),
        ("missing_payload_original_event_id", cancelled & missing_text(C("original_event_id"))),
        ("quantity_must_be_positive", supported & (C("quantity") <= 0)),
        ("unit_price_must_be_positive", created & (C("unit_price") <= 0)),
        (
            "invalid_customer_type",
            created & _present_text(C("customer_type")) & ~C("customer_type").isin(*CUSTOMER_TYPES),
        ),
        ("invalid_currency", created & _present_text(C("currency")) & ~C("currency").isin(*CURRENCIES)),
    ]


INVENTORY = Domain(
    name="inventory",
    topic="inventory_events",
    event_types=STOCK_TYPES,
    payload=_fields(
        "product_id string, warehouse_id string, batch_number string, expiry_date string, "
        "quantity_delta int, supplier_id string, sale_id string, reason string"
    ),
    renames={"reason": "adjustment_reason"},
    date_fields=("expiry_date",),
    silver_rules=_inventory_silver_rules,
    contract_rules=_inventory_contract_rules,
    key_field="product_id",
)

PROCUREMENT = Domain(
    name="procurement",
    topic="procurement_events",
    event_types=PO_TYPES,
    payload=_fields(
        "po_id string, product_id string, ordered_quantity int, supplier_id string, trigger_reason string, "
        "approved_by string, received_quantity int, warehouse_id string, reason string"
    ),
    silver_rules=_procurement_silver_rules,
    contract_rules=_procurement_contract_rules,
    key_field="po_id",
)

SALES = Domain(
    name="sales",
    topic="sales_events",
    event_types=SALE_TYPES,
    payload=_fields(
        "sale_id string, product_id string, warehouse_id string, quantity int, unit_price decimal(10,2), "
        "currency string, customer_type string, original_event_id string"
    ),
    silver_rules=_sales_silver_rules,
    contract_rules=_sales_contract_rules,
    key_field="sale_id",
)

DOMAINS = {d.name: d for d in (INVENTORY, PROCUREMENT, SALES)}


def parse_events(bronze: DataFrame, domain: Domain, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse raw envelopes into typed, flat Silver columns (plus ``dedupe_key``).

    Unknown JSON fields are ignored, absent or mistyped fields become null and
    broken JSON leaves every parsed column null and sets ``unparseable``.
    Columns named in ``carry`` are passed through unchanged.
    """
    parsed = bronze.withColumn("__json", F.from_json(C("raw_event"), _envelope_schema(domain.payload), JSON_OPTIONS))
    # Spark keeps the fields read before the break of a truncated document;
    # a document that is not a complete JSON object counts as wholly unparsed.
    # The extra check runs only for rows the parser already flagged.
    env = C("__json")
    broken = C("raw_event").isNull() | F.when(
        env[CORRUPT_FIELD].isNotNull(), F.json_object_keys(C("raw_event")).isNull()
    ).otherwise(F.lit(False))
    parsed = parsed.withColumn("unparseable", broken).withColumn("__env", F.when(~C("unparseable"), env))
    payload_cols = []
    for f in domain.payload.fields:
        value = C(f"__env.payload.{f.name}")
        if f.name in domain.date_fields:
            value = parse_iso_date(value)
        payload_cols.append(value.alias(domain.renames.get(f.name, f.name)))
    event_time = parse_instant(C("__env.event_time"))
    out = parsed.select(
        C("__env.event_id").alias("event_id"),
        C("__env.event_type").alias("event_type"),
        event_time.alias("event_time"),
        C("__env.producer").alias("producer"),
        C("__env.schema_version").alias("schema_version"),
        *payload_cols,
        F.to_date(event_time).alias("event_date"),
        *[C(c) for c in BRONZE_COLUMNS],
        C("unparseable"),
        *[C(c) for c in carry],
    )
    return out.withColumn("dedupe_key", F.coalesce(C("event_id"), F.sha2(C("raw_event"), 256)))


def silver_codes(domain: Domain) -> Column:
    return codes(domain.silver_rules())


def contract_codes(domain: Domain) -> Column:
    """Producer-contract codes; a broken document has no field, so it lacks all of the envelope and has no known type."""
    return codes(domain.contract_rules())


def silver_messages(silver: DataFrame, domain: Domain) -> DataFrame:
    """Silver rows as keyed producer messages: topic, event_id, event_time, key and the JSON envelope as value.

    Inventory payloads hold all fields, null ones too; the others only those
    with a value.  Fields that Silver does not know are gone.
    """
    with_nulls = {"ignoreNullFields": "false"}
    fields = F.struct(*[C(domain.renames.get(f.name, f.name)).alias(f.name) for f in domain.payload.fields])
    payload = F.to_json(fields, with_nulls if domain.name == "inventory" else {})
    time = iso_utc_text(C("event_time"))
    envelope = F.to_json(F.struct("event_id", "event_type", time.alias("event_time"), "producer", "schema_version"), with_nulls)
    # The envelope's closing brace makes room for the payload.
    value = F.concat(F.regexp_replace(envelope, r"\}$", ""), F.lit(',"payload":'), payload, F.lit("}"))
    return silver.select(C("source_topic").alias("topic"), "event_id", time.alias("event_time"), C(domain.key_field).alias("key"), value.alias("value"))
