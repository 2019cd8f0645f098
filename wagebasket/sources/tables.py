"""Reading the source tables of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wagebasket.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Path of source table ``name`` in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """The nine source tables of a folder, each read once on first use.

    Reads are lazy: a table that a plan never touches is never scanned, and
    Catalyst prunes the columns and pushes the filters of every plan into the
    Parquet scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def payroll(self) -> DataFrame:
        return self._read("payroll")

    @cached_property
    def food_prices(self) -> DataFrame:
        return self._read("food_prices")

    @cached_property
    def payroll_codes(self) -> DataFrame:
        return self._read("payroll_codes")

    @cached_property
    def industry_branches(self) -> DataFrame:
        return self._read("industry_branches")

    @cached_property
    def food_categories(self) -> DataFrame:
        return self._read("food_categories")

    @cached_property
    def price_regions(self) -> DataFrame:
        return self._read("price_regions")

    @cached_property
    def countries(self) -> DataFrame:
        return self._read("countries")

    @cached_property
    def economies(self) -> DataFrame:
        return self._read("economies")

    @cached_property
    def household_spending(self) -> DataFrame:
        return self._read("household_spending")
