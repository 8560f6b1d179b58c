"""Column definitions for the order export and schemas for the downstream tables.

``SOURCE_COLUMNS`` is the single source of truth for the feed. Header mapping, type casting,
validation and table definitions are all derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class ColumnKind(Enum):
    """How a field is parsed. ``TEXT`` preserves empty strings; ``NOTE`` converts them to null."""

    TEXT = auto()
    NOTE = auto()
    NUMBER = auto()
    DISTANCE = auto()
    TIME = auto()


@dataclass(frozen=True)
class SourceColumn:
    """An export column's name, CSV header, kind, data type and maximum length."""

    name: str
    header: str
    kind: ColumnKind
    data_type: DataType = StringType()
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return self.kind in (ColumnKind.TEXT, ColumnKind.NOTE)


MONEY = DecimalType(12, 2)
MEASURE = DecimalType(10, 2)
MONEY_SUM = DecimalType(22, 2)

# The 29 columns of an export, in file order, with their staging types and length limits.
SOURCE_COLUMNS = (
    SourceColumn("restaurant_id", "Restaurant ID", ColumnKind.TEXT, max_length=50),
    SourceColumn("restaurant_name", "Restaurant name", ColumnKind.TEXT, max_length=255),
    SourceColumn("subzone", "Subzone", ColumnKind.TEXT, max_length=255),
    SourceColumn("city", "City", ColumnKind.TEXT, max_length=100),
    SourceColumn("order_id", "Order ID", ColumnKind.TEXT, max_length=50),
    SourceColumn(
        "order_placed_at", "Order Placed At", ColumnKind.TIME, TimestampNTZType()
    ),
    SourceColumn("order_status", "Order Status", ColumnKind.TEXT, max_length=50),
    SourceColumn("delivery", "Delivery", ColumnKind.TEXT, max_length=50),
    SourceColumn("distance", "Distance", ColumnKind.DISTANCE, MEASURE),
    SourceColumn("items_in_order", "Items in order", ColumnKind.TEXT),
    SourceColumn("instructions", "Instructions", ColumnKind.NOTE),
    SourceColumn(
        "discount_construct", "Discount construct", ColumnKind.NOTE, max_length=255
    ),
    SourceColumn("bill_subtotal", "Bill subtotal", ColumnKind.NUMBER, MONEY),
    SourceColumn("packaging_charges", "Packaging charges", ColumnKind.NUMBER, MONEY),
    SourceColumn(
        "restaurant_discount_promo",
        "Restaurant discount (Promo)",
        ColumnKind.NUMBER,
        MONEY,
    ),
    SourceColumn(
        "restaurant_discount_flat_offs_freebies_others",
        "Restaurant discount (Flat offs, Freebies & others)",
        ColumnKind.NUMBER,
        MONEY,
    ),
    SourceColumn("gold_discount", "Gold discount", ColumnKind.NUMBER, MONEY),
    SourceColumn(
        "brand_pack_discount", "Brand pack discount", ColumnKind.NUMBER, MONEY
    ),
    SourceColumn("total", "Total", ColumnKind.NUMBER, MONEY),
    SourceColumn("rating", "Rating", ColumnKind.NUMBER, DecimalType(3, 2)),
    SourceColumn("review", "Review", ColumnKind.NOTE),
    SourceColumn(
        "cancellation_rejection_reason",
        "Cancellation / Rejection reason",
        ColumnKind.NOTE,
        max_length=500,
    ),
    SourceColumn(
        "restaurant_compensation_cancellation",
        "Restaurant compensation (Cancellation)",
        ColumnKind.NUMBER,
        MONEY,
    ),
    SourceColumn(
        "restaurant_penalty_rejection",
        "Restaurant penalty (Rejection)",
        ColumnKind.NUMBER,
        MONEY,
    ),
    SourceColumn(
        "kpt_duration_minutes", "KPT duration (minutes)", ColumnKind.NUMBER, MEASURE
    ),
    SourceColumn(
        "rider_wait_time_minutes",
        "Rider wait time (minutes)",
        ColumnKind.NUMBER,
        MEASURE,
    ),
    SourceColumn(
        "order_ready_marked", "Order Ready Marked", ColumnKind.NOTE, max_length=100
    ),
    SourceColumn(
        "customer_complaint_tag",
        "Customer complaint tag",
        ColumnKind.NOTE,
        max_length=255,
    ),
    SourceColumn("customer_id", "Customer ID", ColumnKind.TEXT, max_length=255),
)

COLUMNS_BY_NAME = {column.name: column for column in SOURCE_COLUMNS}
SOURCE_NAMES = tuple(COLUMNS_BY_NAME)
HEADERS = tuple(column.header for column in SOURCE_COLUMNS)
LINEAGE_COLUMNS = ("source_file_name", "load_date")
RESTAURANT_LABELS = ("restaurant_name", "subzone", "city")
DISCOUNT_COLUMNS = (
    "restaurant_discount_promo",
    "restaurant_discount_flat_offs_freebies_others",
    "gold_discount",
    "brand_pack_discount",
)

# Staging columns that are renamed in the fact table.
FACT_COLUMN_RENAMES = {
    "delivery": "delivery_partner",
    "distance": "distance_km",
    "total": "total_amount",
}


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _source_column_types(*names: str) -> dict[str, DataType]:
    return {name: COLUMNS_BY_NAME[name].data_type for name in names}


UPLOAD_SCHEMA = struct_of(
    upload_id=LongType(),
    load_date=DateType(),
    file_name=StringType(),
    uploaded_at=TimestampType(),
    csv_text=StringType(),
)

RAW_SCHEMA = struct_of(
    **dict.fromkeys(SOURCE_NAMES, StringType()),
    source_file_name=StringType(),
    load_date=DateType(),
)

_STAGING_TYPES = dict(
    **_source_column_types(*SOURCE_NAMES),
    source_file_name=StringType(),
    load_date=DateType(),
    loaded_at=TimestampType(),
)
STAGING_SCHEMA = struct_of(**_STAGING_TYPES)

# Legacy staging schema, in which items_in_order was an integer unit count.
LEGACY_STAGING_SCHEMA = struct_of(**{**_STAGING_TYPES, "items_in_order": IntegerType()})

RESTAURANT_SCHEMA = struct_of(
    restaurant_key=LongType(),
    **_source_column_types("restaurant_id", *RESTAURANT_LABELS),
    created_at=TimestampType(),
)

CUSTOMER_SCHEMA = struct_of(
    customer_key=LongType(),
    customer_id=StringType(),
    created_at=TimestampType(),
)

FACT_SCHEMA = struct_of(
    order_key=LongType(),
    order_id=StringType(),
    restaurant_key=LongType(),
    customer_key=LongType(),
    order_placed_at=TimestampNTZType(),
    order_date=DateType(),
    order_hour=IntegerType(),
    order_status=StringType(),
    delivery_partner=StringType(),
    distance_km=MEASURE,
    **_source_column_types(
        "items_in_order", "discount_construct", "bill_subtotal", "packaging_charges"
    ),
    **_source_column_types(*DISCOUNT_COLUMNS),
    total_amount=MONEY,
    **_source_column_types("rating", "kpt_duration_minutes", "rider_wait_time_minutes"),
    **_source_column_types("order_ready_marked", "customer_complaint_tag"),
    source_file_name=StringType(),
    load_date=DateType(),
    loaded_at=TimestampType(),
)
REVIEW_SCHEMA = struct_of(
    review_id=LongType(),
    **{
        name: COLUMNS_BY_NAME[name].data_type
        for name in ("restaurant_id", "rating", "review", "customer_complaint_tag")
    },
)
