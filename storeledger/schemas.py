"""Declared schemas of the raw shop tables and the ingestion log.

Raw tables are typed but carry no constraints: every column is nullable and no
key is unique, so duplicates and dirt arrive as they are and staging cleans
them.  Each schema lists columns in file order; loads match them by name.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

#: Raw table name -> Spark DDL, columns in file order.  The first column is the
#: logical key (not unique in raw data).
RAW_DDL: dict[str, str] = {
    "marketing_campaigns": (
        "campaign_id string, campaign_name string, channel string, budget decimal(12,2), "
        "start_date date, end_date date, target_segment string"
    ),
    "customers": (
        "customer_id string, first_name string, last_name string, email string, "
        "signup_date date, city string, state string, country string, customer_segment string"
    ),
    "products": (
        "product_id string, product_name string, category string, subcategory string, "
        "brand string, unit_price decimal(12,2), cost_price decimal(12,2), active_flag string"
    ),
    "shop_orders": (
        "order_id string, customer_id string, order_date date, order_status string, "
        "campaign_id string"
    ),
    "order_items": (
        "order_item_id string, order_id string, product_id string, quantity int, "
        "unit_price decimal(12,2), discount decimal(12,2), tax decimal(12,2), "
        "item_total decimal(12,2)"
    ),
    "payments": (
        "payment_id string, order_id string, payment_method string, payment_status string, "
        "payment_amount decimal(12,2), currency string, transaction_id string, "
        "payment_date timestamp_ntz"
    ),
    "shipments": (
        "shipment_id string, order_id string, shipment_date date, "
        "expected_delivery_date date, actual_delivery_date date, "
        "shipping_provider string, shipment_status string"
    ),
    "refunds": (
        "refund_id string, order_id string, refund_reason string, refund_status string, "
        "refund_amount decimal(12,2), refund_date date"
    ),
}

#: The order in which a load manifest lists the raw tables.
RAW_TABLES: tuple[str, ...] = tuple(RAW_DDL)

#: The log of site visits, which isn't part of the daily load.
VISITS_DDL = "visit_id bigint, customer_id string, visit_time timestamp_ntz, campaign_id string, order_id string"

INGESTION_LOG_DDL = (
    "log_id int, file_name string, table_name string, rows_loaded int, "
    "load_status string, loaded_at timestamp_ntz, error_message string"
)

#: Maximum length, in characters, of string columns; every other string column
#: of the raw tables holds at most ``DEFAULT_STRING_LIMIT``.
DEFAULT_STRING_LIMIT = 100
STRING_LIMITS: dict[str, int] = {
    "product_name": 200,
    "refund_reason": 200,
    "email": 150,
    "transaction_id": 150,
    "file_name": 150,
    "active_flag": 50,
    "currency": 50,
    "load_status": 50,
}


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a flat ``name type, ...`` DDL string (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_text = part.split(None, 1)
        type_text = type_text.strip()
        decimal = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", type_text)
        dtype = T.DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE_TYPES[type_text]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def raw_schema(table: str) -> T.StructType:
    """The declared StructType of a raw table."""
    return ddl_schema(RAW_DDL[table])


def string_limit(column: str) -> int:
    return STRING_LIMITS.get(column, DEFAULT_STRING_LIMIT)
