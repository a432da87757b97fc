"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(28, 4)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_MEASURE_TYPES = {
    "units_sold": _LONG,
    "net_revenue": MONEY,
    "price": MONEY,
    "weather_temp_f": _DOUBLE,
    "promo_flag": _LONG,
}
MEASURES = tuple(_MEASURE_TYPES)
SALES_KEY = ("sale_date", "store_id", "sku_id")

SALES = _struct(
    sale_date=_DATE,
    store_id=_TEXT,
    sku_id=_TEXT,
    **_MEASURE_TYPES,
    loaded_at=_TIMESTAMP,
)

STORES = _struct(
    store_id=_TEXT,
    store_name=_TEXT,
    city=_TEXT,
    state=_TEXT,
    region=_TEXT,
    store_format=_TEXT,
    square_feet=_LONG,
    opened_year=_LONG,
    traffic_factor=_DOUBLE,
)

SKUS = _struct(
    sku_id=_TEXT,
    sku_name=_TEXT,
    category=_TEXT,
    subcategory=_TEXT,
    brand=_TEXT,
    regular_price=MONEY,
    base_demand=_DOUBLE,
    peak_month=_LONG,
    seasonality_amplitude=_DOUBLE,
    weather_temp_coef=_DOUBLE,
    lifecycle=_TEXT,
)

CORRECTIONS = _struct(
    change_id=_LONG,
    changed_at=_TIMESTAMP,
    voided=BooleanType(),
    sale_date=_DATE,
    store_id=_TEXT,
    sku_id=_TEXT,
    **_MEASURE_TYPES,
    reason=_TEXT,
)

CUSTOM_HOLIDAYS = _struct(
    holiday_name=_TEXT, region=_TEXT, first_date=_DATE, last_date=_DATE
)

ARIMA_FEED = _struct(
    run_date=_DATE,
    store_id=_TEXT,
    sku_id=_TEXT,
    forecast_timestamp=_TIMESTAMP,
    forecast_value=_DOUBLE,
    standard_error=_DOUBLE,
    confidence_level=_DOUBLE,
    prediction_interval_lower_bound=_DOUBLE,
    prediction_interval_upper_bound=_DOUBLE,
    confidence_interval_lower_bound=_DOUBLE,
    confidence_interval_upper_bound=_DOUBLE,
)

TFT_FEED = _struct(
    run_date=_DATE,
    series_id=_TEXT,
    store_id=_TEXT,
    sku_id=_TEXT,
    sale_date=_TEXT,
    predicted_units_sold=_struct(
        value=_TEXT,
        quantile_predictions=ArrayType(_DOUBLE),
        quantile_values=ArrayType(_DOUBLE),
    ),
)

PROMO_PLAN = _struct(
    planned_at=_TIMESTAMP,
    store_id=_TEXT,
    sku_id=_TEXT,
    sale_date=_DATE,
    promo_flag=_LONG,
    price=MONEY,
    weather_temp_f=_DOUBLE,
)

SCHEMAS_BY_TABLE = {
    "sales_facts_raw": SALES,
    "stores": STORES,
    "skus": SKUS,
    "sales_corrections": CORRECTIONS,
    "custom_holidays": CUSTOM_HOLIDAYS,
    "arima_feed": ARIMA_FEED,
    "tft_feed": TFT_FEED,
    "promo_plan": PROMO_PLAN,
}


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type. Extra columns are ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is "
        + actual_types.get(field.name, "missing")
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")
