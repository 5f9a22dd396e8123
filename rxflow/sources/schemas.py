"""Declared columns and types of the operational tables, and reads that insist on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rxflow.sources.tables import read_table

DECLARED = {
    "products": (
        "product_id string, supplier_id string, brand_name string, generic_name string, hsn_code string, form_factor string, "
        "drug_schedule string, therapeutic_class string, status string, mrp_per_unit decimal(10,2), extract_date date"
    ),
    "suppliers": (
        "supplier_id string, name string, gstin string, drug_license_no string, license_expiry_date date, supplier_type string, "
        "payment_terms string, typical_lead_time_days int, status string, "
        "contacts array<struct<contact_name: string, role: string, phone: string, email: string, is_primary: boolean>>, "
        "addresses array<struct<type: string, address_line_1: string, city: string, state: string, pincode: string>>, extract_date date"
    ),
    "warehouse_locations": "location_id string, name string, temperature_range string, is_active boolean, extract_date date",
    "users": (
        "user_id string, username string, full_name string, email string, password_hash string, role string, status string, "
        "created_at timestamp, last_login timestamp"
    ),
    "customers": (
        "customer_id string, full_name string, phone string, email string, address string, date_of_birth date, "
        "government_id string, created_at timestamp"
    ),
    "prescriptions": (
        "prescription_id string, customer_id string, doctor_name string, prescription_date date, "
        "items array<struct<prescription_item_id: string, product_id: string, dosage_instructions: string>>"
    ),
    "invoices": (
        "sale_id string, user_id string, customer_id string, prescription_id string, invoice_number string, "
        "total_amount_payable decimal(12,2), payment_method string, status string, sale_timestamp timestamp, "
        "lines array<struct<sale_item_id: string, product_id: string, quantity_sold: int, mrp_at_sale: decimal(10,2), "
        "price_per_unit_at_sale: decimal(10,2), line_total: decimal(12,2)>>"
    ),
    "purchase_orders": (
        "po_id string, supplier_id string, created_by string, po_number string, order_date date, expected_delivery_date date, "
        "status string, lines array<struct<po_item_id: string, product_id: string, quantity_ordered: int, "
        "unit_price: decimal(10,2), line_total: decimal(12,2)>>, "
        "receipts array<struct<grn_id: string, received_by: string, receipt_date: timestamp, status: string>>"
    ),
    "payments": (
        "payment_id string, related_sale_id string, related_po_id string, payer_type string, payment_method string, "
        "amount decimal(12,2), payment_date timestamp, transaction_ref string, status string"
    ),
    "audit_logs": (
        "log_id bigint, user_id string, entity_id string, action string, entity string, old_values string, new_values string, "
        "timestamp timestamp, ip_address string"
    ),
}


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or holds it with another type."""


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of ``df``; raises ``SchemaMismatch`` unless each is there with its type.

    Columns beyond the declared ones are left out.
    """
    declared = T.StructType.fromDDL(DECLARED[table])
    found = {f.name: f.dataType.simpleString() for f in df.schema}
    wrong = [f"{f.name}: {found.get(f.name, 'missing')}" for f in declared if found.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise SchemaMismatch(f"{table} differs from its declared schema in {', '.join(wrong)}")
    return df.select(*declared.names)


def read_declared(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One landed operational table by its declared columns and types."""
    return check_columns(read_table(spark, base_dir, table), table)
