"""Schemas for all input tables. Raw feed columns are kept as strings so that ingestion is lossless."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_FLAG = BooleanType()
_PRICE = DecimalType(10, 2)
_TIME = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LANDED_FILES_SCHEMA = _build_schema(
    file_id=_BIGINT, site_id=_BIGINT, file_name=_TEXT, arrived_at=_TIME, content=_TEXT
)

# Lineage columns added to each row at load time.
LINEAGE_SCHEMA = _build_schema(
    site_id=_BIGINT, loaded_at=_TIME, file_id=_BIGINT, record_no=_INT
)

RAW_TABLES = {
    "order_rows": _build_schema(
        order_id=_TEXT,
        order_date=_TEXT,
        venue=_TEXT,
        total=_TEXT,
        customer_id=_TEXT,
        meal_plan_id=_TEXT,
        loaded_at=_TIME,
    ),
    "kiosk_txns": _build_schema(
        transaction_id=_TEXT,
        txn_time=_TEXT,
        kiosk_id=_TEXT,
        venue_name=_TEXT,
        total=_TEXT,
        payment_method=_TEXT,
        customer_id=_TEXT,
        loaded_at=_TIME,
    ),
    "payment_events": _build_schema(
        event_id=_TEXT, event_type=_TEXT, created=_BIGINT, payload=_TEXT
    ),
    "hall_swipes": _build_schema(
        plan_id=_TEXT,
        plan_name=_TEXT,
        swipes=_TEXT,
        report_date=_TEXT,
        site_id=_BIGINT,
        loaded_at=_TIME,
    ),
}

MASTER_TABLES = {
    "locations": _build_schema(
        location_id=_TEXT,
        location_name=_TEXT,
        category=_TEXT,
        subcategory=_TEXT,
        building=_TEXT,
        profit_center=_BIGINT,
        accepts_meal_plan=_FLAG,
        accepts_dining_points=_FLAG,
        accepts_convenience_points=_FLAG,
        accepts_cash=_FLAG,
        accepts_credit=_FLAG,
        operating_hours=_TEXT,
        seating_capacity=_INT,
    ),
    "products": _build_schema(
        product_id=_TEXT,
        product_name=_TEXT,
        category=_TEXT,
        subcategory=_TEXT,
        location_type=_TEXT,
        base_price=_PRICE,
        size=_TEXT,
        dietary_tags=_TEXT,
        allergens=_TEXT,
        calories=_TEXT,
        description=_TEXT,
    ),
    "meal_plans": _build_schema(
        plan_id=_TEXT,
        plan_name=_TEXT,
        plan_type=_TEXT,
        description=_TEXT,
        meals_per_week=_INT,
        meals_per_semester=_INT,
        dining_points_per_semester=_PRICE,
        convenience_points_per_semester=_PRICE,
        guest_meals_included=_INT,
        price_per_semester=_PRICE,
        academic_year=_TEXT,
        target_audience=_TEXT,
        weekly_reset_day=_TEXT,
        weekly_reset_time=_TEXT,
    ),
}

TABLES = {**RAW_TABLES, **MASTER_TABLES}


def schema_with_lineage(table_name: str) -> StructType:
    """Return the storage schema of a raw table: its declared columns plus the lineage columns."""
    raw_schema = RAW_TABLES[table_name]
    return StructType(
        raw_schema.fields
        + [field for field in LINEAGE_SCHEMA if field.name not in raw_schema.names]
    )
