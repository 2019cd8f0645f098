"""Declared schemas of the raw source tables.

Sources are read under these schemas instead of being inferred, so a file whose
column types do not fit fails at read time rather than silently changing the
meaning of a later stage.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PAYROLL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("value", MONEY),
    T.StructField("value_type_code", T.IntegerType()),
    T.StructField("unit_code", T.IntegerType()),
    T.StructField("calculation_code", T.IntegerType()),
    T.StructField("industry_branch_code", T.StringType()),
    T.StructField("payroll_year", T.IntegerType()),
    T.StructField("payroll_quarter", T.IntegerType()),
    T.StructField("reporter_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

FOOD_PRICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("value", MONEY),
    T.StructField("category_code", T.IntegerType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("outlet_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PAYROLL_CODES = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
])

INDUSTRY_BRANCHES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

FOOD_CATEGORIES = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_value", T.DoubleType()),
    T.StructField("price_unit", T.StringType()),
])

PRICE_REGIONS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

COUNTRIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("region_in_world", T.StringType()),
    T.StructField("government_type", T.StringType()),
    T.StructField("landlocked", T.BooleanType()),
    T.StructField("independence_year", T.IntegerType()),
])

ECONOMIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gdp", T.DecimalType(20, 2)),
    T.StructField("population", T.LongType()),
    T.StructField("gini", T.DoubleType()),
    T.StructField("taxes", T.DoubleType()),
    T.StructField("fertility", T.DoubleType()),
    T.StructField("mortality_under5", T.DoubleType()),
])

HOUSEHOLD_SPENDING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("household_type", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("survey_year", T.IntegerType()),
    T.StructField("category_code", T.IntegerType()),
    T.StructField("amount", MONEY),
])

SCHEMAS: dict[str, T.StructType] = {
    "payroll": PAYROLL,
    "food_prices": FOOD_PRICES,
    "payroll_codes": PAYROLL_CODES,
    "industry_branches": INDUSTRY_BRANCHES,
    "food_categories": FOOD_CATEGORIES,
    "price_regions": PRICE_REGIONS,
    "countries": COUNTRIES,
    "economies": ECONOMIES,
    "household_spending": HOUSEHOLD_SPENDING,
}
