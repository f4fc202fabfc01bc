"""Declared schemas of the eleven input tables.

Timestamps carry no time zone, so they are ``TIMESTAMP_NTZ``: calendar
arithmetic on them does not depend on the session zone.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


PRICE_OBS = _schema(
    ("id", LongType()),
    ("value", DoubleType()),
    ("category_code", IntegerType()),
    ("date_from", TimestampNTZType()),
    ("date_to", TimestampNTZType()),
    ("region_code", StringType()),
    ("loaded_at", TimestampNTZType()),
)

PAYROLL = _schema(
    ("id", LongType()),
    ("value", DoubleType()),
    ("value_type_code", IntegerType()),
    ("unit_code", IntegerType()),
    ("calculation_code", IntegerType()),
    ("industry_branch_code", StringType()),
    ("payroll_year", IntegerType()),
    ("payroll_quarter", IntegerType()),
)

PRICE_CATEGORY = _schema(
    ("code", IntegerType()),
    ("name", StringType()),
    ("price_value", DoubleType()),
    ("price_unit", StringType()),
)

CODE_LIST_TEXT = _schema(("code", StringType()), ("name", StringType()))
CODE_LIST_INT = _schema(("code", IntegerType()), ("name", StringType()))

AREA_DISTRICT = _schema(
    ("code", StringType()),
    ("name", StringType()),
    ("region_code", StringType()),
)

COUNTRY_INFO = _schema(
    ("country", StringType()),
    ("abbreviation", StringType()),
    ("capital_city", StringType()),
    ("continent", StringType()),
    ("currency_code", StringType()),
    ("population", LongType()),
    ("surface_area", DoubleType()),
)

ECONOMY = _schema(
    ("country", StringType()),
    ("year", IntegerType()),
    ("gdp", DoubleType()),
    ("population", DoubleType()),
    ("gini", DoubleType()),
    ("taxes", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "price_obs": PRICE_OBS,
    "payroll": PAYROLL,
    "price_category": PRICE_CATEGORY,
    "payroll_branch": CODE_LIST_TEXT,
    "payroll_calc": CODE_LIST_INT,
    "payroll_unit": CODE_LIST_INT,
    "payroll_value_type": CODE_LIST_INT,
    "area_region": CODE_LIST_TEXT,
    "area_district": AREA_DISTRICT,
    "country_info": COUNTRY_INFO,
    "economy": ECONOMY,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
