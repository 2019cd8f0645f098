"""Merging deliveries into current-state tables.

Both merges keep one winning version per key: the union of the stored rows
with the arriving rows, then one aggregate per key. The winner depends only
on the rows, not on their order or batch split, so merging the same rows
again, in any order, gives the same table.

The tables are stored partitioned (see ``wagebasket.storage.partitioned``)
by a value that is a function of the key, so a delivery rewrites only the
partitions it touches: price history by the year of the observed week (late
and re-submitted rows touch few years), payroll by a hash bucket of the
record id. Rows are shuffled once, by partition and a part of the keys' hash:
that brings all versions of a key together, and gives each file of a
partition to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagebasket.plans.payroll import latest_versions
from wagebasket.sources.schemas import FOOD_PRICES, PAYROLL
from wagebasket.storage.partitioned import read_partitions, write_partitions

PRICE_KEY = ("category_code", "region_code", "outlet_id", "date_from")
# Hash buckets of the payroll current-state table. A delivery rewrites the buckets its ids fall in;
# choose about one bucket per gigabyte of current state.
ID_BUCKETS = 16
# Into how many parts the rows of one partition are dealt while they are merged.
PARTS = 32


def latest_observations(food_prices: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per food, region, outlet and week: the latest loaded, ties to the greater id.

    Grouping treats NULL region codes as equal to each other. ``within`` names columns that follow from
    these four; rows already grouped by them aren't shuffled again.
    """
    keys = [*within, *PRICE_KEY]
    cols = [c for c in food_prices.columns if c not in keys]
    best = food_prices.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct("loaded_at", "id")).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*food_prices.columns)


def _touched(target: str, batch: DataFrame, part: str, part_value: Column, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The stored rows in the partitions that ``batch`` touches, and the batch with its partitions."""
    full = T.StructType(list(schema) + [T.StructField(part, T.IntegerType())])
    arriving = batch.select(*schema.fieldNames()).withColumn(part, part_value.cast("int"))
    touched = [r[0] for r in arriving.select(part).distinct().collect()]
    return read_partitions(batch.sparkSession, target, part, full, only=touched), arriving


def _merge(target: str, batch: DataFrame, part: str, part_value: Column, schema: T.StructType, keys: Sequence[str],
           keep: Callable[[DataFrame, Sequence[str]], DataFrame], layout: str) -> DataFrame:
    stored, arriving = _touched(target, batch, part, part_value, schema)
    # The low bits of the hash may be the partition already.
    dealt = F.pmod(F.shiftright(F.xxhash64(*keys), 20), F.lit(PARTS))
    rows = stored.unionByName(arriving).withColumn("_dealt", dealt).repartition(part, "_dealt")
    write_partitions(keep(rows, [part, "_dealt"]).drop("_dealt"), target, part, layout, placed=True)
    return read_partitions(batch.sparkSession, target, part, arriving.schema).select(*schema.fieldNames())


def _id_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets))


def current_payroll(target: str, batch: DataFrame, buckets: int = ID_BUCKETS) -> DataFrame:
    """Stored payroll rows in the partitions that the ids of ``batch`` fall in."""
    return _touched(target, batch, "id_bucket", _id_bucket(buckets), PAYROLL)[0].select(*PAYROLL.names)


def current_observations(target: str, batch: DataFrame) -> DataFrame:
    """Stored price observations of the years that ``batch`` has observations of."""
    return _touched(target, batch, "week_year", F.year("date_from"), FOOD_PRICES)[0].select(*FOOD_PRICES.names)


def merge_payroll_revisions(target: str, batch: DataFrame, buckets: int = ID_BUCKETS) -> DataFrame:
    """Upsert a payroll delivery: each id keeps its version with the greatest ``published_at``."""
    return _merge(target, batch, "id_bucket", _id_bucket(buckets), PAYROLL, ["id"], latest_versions, f"xxhash64(id) mod {buckets}")


def merge_price_observations(target: str, batch: DataFrame) -> DataFrame:
    """Merge arriving observations; re-submitted copies of an observation collapse to the latest."""
    return _merge(target, batch, "week_year", F.year("date_from"), FOOD_PRICES, PRICE_KEY, latest_observations,
                  "year(date_from)")


PRICES_INCREMENTAL_MERGE_SQL = """
SELECT id, value, category_code, date_from, date_to, region_code, outlet_id, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY category_code, region_code, outlet_id, date_from
                               ORDER BY loaded_at DESC, id DESC) AS rn
  FROM food_prices) WHERE rn = 1
"""
