"""Weekly price streams: a national weekly index closed after a delay, and price-jump alerts.

Both read observations in arrival (``loaded_at``) order. A streaming aggregate
keeps running sums per week in checkpointed state; each micro-batch's changed
weeks are merged into stored tables by key, which makes a replayed batch
harmless. The tables are partitioned by the year of the week, so a
micro-batch reads and rewrites only the years it touches.

The weekly index does not use an event-time watermark: whether a row is on
time is decided by the row alone (loaded no later than its week's closing
time), so the result cannot depend on how arrivals are cut into micro-batches,
and the weeks still open when the input ends belong to the result too. A
watermark in append mode would drop rows by batch progress and never emit
those last weeks. The arrival clock (latest ``loaded_at`` seen) only marks
weeks closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wagebasket.functions.columns import div_round, pct_change, utc_day_start
from wagebasket.functions.sqltext import cents, pct, round_div
from wagebasket.plans.marts import priced_rows
from wagebasket.plans.prices import named_food_rows
from wagebasket.storage.partitioned import (keys_match, read_partitions, touched_values,
                                            upsert_partitions, write_partitions)
from wagebasket.storage.tables import filesystem
from wagebasket.streaming.panels import PART

WEEKLY = T.StructType([
    T.StructField("food", T.StringType()), T.StructField("week_start", T.DateType()),
    T.StructField("value_sum", T.DecimalType(28, 2)), T.StructField("n_obs", T.LongType()),
    T.StructField("closes_at", T.TimestampType()), T.StructField("last_loaded", T.TimestampType()),
    T.StructField("closed_in_batch", T.LongType())])
REGIONAL_WEEKLY = T.StructType([
    T.StructField("food", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("week_start", T.DateType()), T.StructField("value_sum", T.DecimalType(28, 2)),
    T.StructField("n_obs", T.LongType()), T.StructField("avg_price", T.DecimalType(18, 2))])
ALERTS = T.StructType([
    T.StructField("food", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("week_start", T.DateType()), T.StructField("avg_price", T.DecimalType(18, 2)),
    T.StructField("prev_avg_price", T.DecimalType(18, 2)), T.StructField("change_pct", T.DecimalType(18, 2))])


def closing_time(max_delay_days: int):
    """When the week of a row closes: ``max_delay_days`` after the start of its ``date_to`` (UTC)."""
    return utc_day_start("date_to", max_delay_days)


def _week_year(df: DataFrame) -> DataFrame:
    return df.withColumn(PART, F.year("week_start"))


def start_weekly_index(stream: DataFrame, categories: DataFrame, target: str, checkpoint: str,
                       max_delay_days: int = 14, trigger: dict | None = None) -> list[StreamingQuery]:
    """National weekly mean price per food, each week closed ``max_delay_days`` after it ends.

    Two queries share the source. One writes every late row (loaded after its
    week closed) to ``{target}/late``, keyed by micro-batch so a replay
    rewrites the same folder. The other aggregates on-time rows per food and
    week into ``{target}/weekly``; once the arrival clock (the latest
    ``loaded_at`` seen, late rows included) passes a week's closing time, the
    week is marked closed in the batch that closed it. An on-time row that
    reaches the stream after that still counts.
    """
    trig = trigger or {"availableNow": True}
    close = closing_time(max_delay_days)
    late = stream.filter(F.col("loaded_at") > close)

    def write_late(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/late/batch={batch_id}")

    q_late = (late.writeStream.foreachBatch(write_late)
              .option("checkpointLocation", f"{checkpoint}/late").trigger(**trig).start())

    # Every row of a known food advances the arrival clock; only on-time rows enter the sums.
    on_time = F.col("loaded_at") <= close
    weekly = named_food_rows(stream, categories).groupBy("food", F.col("date_from").alias("week_start")).agg(
        F.sum(F.when(on_time, F.col("value"))).alias("value_sum"), F.count_if(on_time).alias("n_obs"),
        F.max(close).alias("closes_at"), F.max("loaded_at").alias("last_loaded"))
    keys = ["food", "week_start"]

    def write_weekly(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _merge_weeks(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge_weeks(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{target}/weekly"
        updates = _week_year(batch)
        closed = read_partitions(spark, path, PART, WEEKLY, only=touched_values(updates, PART)).filter(
            F.col("closed_in_batch").isNotNull()).select(*keys, "closed_in_batch")
        # On-time rows can arrive in any order: a closed week takes their sums and stays closed.
        updates = updates.join(closed, keys_match(updates, closed, keys), "left").select(
            *(updates[c] for c in updates.columns), closed["closed_in_batch"])
        upsert_partitions(path, updates, keys, PART, "year(week_start)")
        clock = batch.agg(F.max("last_loaded")).first()[0]
        if clock is None:
            return
        closing = F.col("closed_in_batch").isNull() & (F.col("closes_at") < F.lit(clock))
        years = touched_values(read_partitions(spark, path, PART, WEEKLY).filter(closing), PART)
        if years:
            rows = read_partitions(spark, path, PART, WEEKLY, only=years)
            marked = rows.withColumn("closed_in_batch",
                                     F.when(closing, F.lit(batch_id)).otherwise(F.col("closed_in_batch")))
            write_partitions(marked, path, PART, "year(week_start)")

    q_weekly = (weekly.writeStream.outputMode("update").foreachBatch(write_weekly)
                .option("checkpointLocation", f"{checkpoint}/weekly").trigger(**trig).start())
    return [q_late, q_weekly]


def read_weekly_index(spark: SparkSession, target: str) -> DataFrame:
    """The weekly index: weeks with at least one on-time observation, closed or still open."""
    return read_partitions(spark, f"{target}/weekly", PART, WEEKLY).filter(F.col("n_obs") > 0).select(
        "food", "week_start", div_round("value_sum", "n_obs", 2).alias("avg_price"), "n_obs")


def read_closed_weeks(spark: SparkSession, target: str) -> DataFrame:
    """Weeks already closed, with the micro-batch that closed them."""
    return read_partitions(spark, f"{target}/weekly", PART, WEEKLY).filter(
        F.col("closed_in_batch").isNotNull()).select("food", "week_start", "closed_in_batch")


def read_late_rows(spark: SparkSession, target: str, schema) -> DataFrame:
    """The observations set aside because they arrived after their week closed."""
    return spark.read.schema(schema).parquet(f"{target}/late")


def start_price_jump_alerts(stream: DataFrame, categories: DataFrame, regions: DataFrame, target: str,
                            checkpoint: str, threshold_pct: float = 20, trigger: dict | None = None) -> StreamingQuery:
    """Alerts when a food's weekly regional mean moves more than ``threshold_pct`` from the week before.

    Each micro-batch upserts the changed weekly means, then recomputes the
    alerts of the changed weeks and of the weeks right after them: a late row
    can raise an alert or withdraw one. ``{target}/alerts`` holds the current
    alerts; ``{target}/alert_log`` records each raise and withdrawal with the
    micro-batch that made it.
    """
    rows = priced_rows(stream, categories, regions).filter(F.col("value").isNotNull())
    weekly = rows.groupBy("food", "region", F.col("date_from").alias("week_start")).agg(
        F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("n_obs"))
    keys = ["food", "region", "week_start"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _merge_alerts(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge_alerts(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        means, alerts = f"{target}/weekly", f"{target}/alerts"
        upsert_partitions(means, _week_year(batch.withColumn("avg_price", div_round("value_sum", "n_obs", 2))),
                          keys, PART, "year(week_start)")
        touched = _week_year(batch.select(*keys).unionByName(
            batch.select("food", "region", F.date_add("week_start", 7).alias("week_start"))).distinct())
        years = touched_values(touched, PART)
        # The weeks before the touched ones may lie in the previous year.
        m = read_partitions(spark, means, PART, REGIONAL_WEEKLY,
                            only=sorted({y for y in years} | {y - 1 for y in years if y is not None},
                                        key=lambda y: (y is None, y)))
        cur = m.join(touched, keys_match(m, touched, keys), "left_semi")
        prev = m.select(F.col("food").alias("_f"), F.col("region").alias("_r"),
                        F.col("week_start").alias("_w"), F.col("avg_price").alias("prev_avg_price"))
        pairs = cur.join(prev, cur["food"].eqNullSafe(prev["_f"]) & (cur["region"] == prev["_r"])
                         & (F.date_sub(cur["week_start"], 7) == prev["_w"]), "inner")
        fresh = (pairs.filter(F.col("prev_avg_price") != 0)
                 .select(*keys, "avg_price", "prev_avg_price",
                         pct_change("avg_price", "prev_avg_price").alias("change_pct"))
                 .filter(F.abs("change_pct") > threshold_pct))
        old = read_partitions(spark, alerts, PART, ALERTS, only=years).drop(PART)
        old_touched = old.join(touched, keys_match(old, touched, keys), "left_semi")
        withdrawn = old_touched.join(fresh, keys_match(old_touched, fresh, keys), "left_anti")
        raised = fresh.join(old_touched, keys_match(fresh, old_touched, keys), "left_anti")
        log = (raised.withColumn("event", F.lit("raised"))
               .unionByName(withdrawn.withColumn("event", F.lit("withdrawn")))
               .withColumn("batch_id", F.lit(batch_id)))
        # A replayed batch finds its own alerts already stored; what it logged the first time stays.
        logged = f"{target}/alert_log/batch={batch_id}"
        fs, done, _ = filesystem(spark, f"{logged}/_SUCCESS")
        if not fs.exists(done):
            log.write.mode("overwrite").parquet(logged)
        kept = old.join(touched, keys_match(old, touched, keys), "left_anti")
        write_partitions(_week_year(kept.unionByName(fresh)), alerts, PART, "year(week_start)", replace=years)

    return (weekly.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts standing after the latest micro-batch."""
    return read_partitions(spark, f"{target}/alerts", PART, ALERTS).select(*ALERTS.fieldNames())


# Reference SQL (DuckDB): the final state each stream must reach once all rows have arrived.

WEEKLY_PRICE_INDEX_STREAM_SQL = f"""
SELECT c.name AS food, p.date_from AS week_start,
       {round_div(f"sum({cents('p.value')})", "100 * count(*)", 2)} AS avg_price, count(*) AS n_obs
FROM food_prices p JOIN food_categories c ON p.category_code = c.code
WHERE c.name IS NOT NULL AND p.value IS NOT NULL AND p.loaded_at <= CAST(p.date_to + 14 AS TIMESTAMP)
GROUP BY c.name, p.date_from
"""

PRICE_JUMP_ALERTS_STREAM_SQL = f"""
WITH x AS (SELECT c.name AS food, r.name AS region, p.date_from AS week_start, p.value
           FROM food_prices p LEFT JOIN food_categories c ON p.category_code = c.code
           JOIN price_regions r ON p.region_code = r.code WHERE r.name IS NOT NULL AND p.value IS NOT NULL),
m AS (SELECT food, region, week_start, {round_div(f"sum({cents('value')})", "100 * count(*)", 2)} AS avg_price
      FROM x GROUP BY food, region, week_start),
j AS (SELECT c.food, c.region, c.week_start, c.avg_price, p.avg_price AS prev_avg_price,
             {pct('c.avg_price', 'p.avg_price')} AS change_pct
      FROM m c JOIN m p ON c.food IS NOT DISTINCT FROM p.food AND c.region = p.region
                       AND c.week_start - 7 = p.week_start
      WHERE p.avg_price <> 0)
SELECT * FROM j WHERE abs(change_pct) > 20
"""
