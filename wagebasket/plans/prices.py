"""Question 3 and the price panel analyses: which food gets dearer most slowly?

Year-on-year and span comparisons read the national panel P, limited to years
with wages where the question compares with wages. Observation-level analyses
(weekly means, seasonality, volatility, anomalies, trimming, quantiles) read
the raw rows; all of them are aggregates with a map-side partial step, so a
food or region holding a large share of the rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagebasket.functions.columns import decimal, mean, pct_change, utc_day_start, utc_days_after
from wagebasket.functions.sqltext import cents, pct, round_div
from wagebasket.operators.joins import measured
from wagebasket.operators.panel import prior
from wagebasket.session import shared_dir
from wagebasket.plans.marts import PRICE_BY_REGION_YEAR_SQL, PRICE_BY_YEAR_SQL, WAGE_BY_BRANCH_YEAR_SQL, priced_rows

PRICE = "avg_price_year"


def price_lowest_yoy(prices_with_wages: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` smallest one-year price changes, ties broken by food, then year."""
    pairs = prior(prices_with_wages, ["foodstuff"], "year", [PRICE])
    out = pairs.select(
        F.col("prev_year").alias("start_year"),
        F.col("year").alias("end_year"),
        "foodstuff",
        F.col(f"prev_{PRICE}").alias("price_start_year"),
        F.col(PRICE).alias("price_end_year"),
        pct_change(PRICE, f"prev_{PRICE}").alias("price_decrease_pct"),
    ).filter(F.col("price_decrease_pct").isNotNull())
    return out.orderBy("price_decrease_pct", "foodstuff", "end_year").limit(n)


def price_growth_span(prices_with_wages: DataFrame, span: int = 12) -> DataFrame:
    """Total change per food between years ``span`` apart, slowest first."""
    pairs = prior(prices_with_wages, ["foodstuff"], "year", [PRICE], offset=span)
    return (pairs.filter(F.col(PRICE).isNotNull())
            .select(F.col("foodstuff").alias("item"),
                    F.col("prev_year").alias("year_start"),
                    F.col("year").alias("year_end"),
                    F.col(f"prev_{PRICE}").alias("price_start"),
                    F.col(PRICE).alias("price_end"),
                    pct_change(PRICE, f"prev_{PRICE}").alias("price_increase"))
            .orderBy(F.asc_nulls_last("price_increase"), "item"))


def price_yoy_by_region(regional: DataFrame) -> DataFrame:
    """Year-on-year change of each food's mean price within each region."""
    pairs = prior(regional, ["food", "region"], "year", ["avg_price"])
    return pairs.select("food", "region", "year", "avg_price",
                        F.col("prev_avg_price"),
                        pct_change("avg_price", "prev_avg_price").alias("price_change_pct"))


def price_growth_span_by_region(regional: DataFrame, span: int = 12) -> DataFrame:
    """Total change of each food in each region between years ``span`` apart."""
    pairs = prior(regional, ["food", "region"], "year", ["avg_price"], offset=span)
    return (pairs.filter(F.col("avg_price").isNotNull())
            .select("food", "region",
                    F.col("prev_year").alias("year_start"), F.col("year").alias("year_end"),
                    F.col("prev_avg_price").alias("price_start"), F.col("avg_price").alias("price_end"),
                    pct_change("avg_price", "prev_avg_price").alias("price_increase")))


def regional_price_dispersion(regional: DataFrame) -> DataFrame:
    """Cheapest and dearest region of each food and year, and the spread between them.

    Ties go to the region name first in code-point order.
    """
    rows = regional.filter(F.col("food").isNotNull() & F.col("year").isNotNull() & F.col("avg_price").isNotNull())
    stats = rows.groupBy("food", "year").agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
        F.min_by("region", F.struct("avg_price", "region")).alias("cheapest_region"),
        F.min_by("region", F.struct(-F.col("avg_price"), F.col("region"))).alias("dearest_region"))
    return stats.withColumn("spread_pct", pct_change("max_price", "min_price"))


def named_food_rows(food_prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Observations of a known food with a value and a week, from any region."""
    foods = categories.filter(F.col("name").isNotNull()).select(
        F.col("code").alias("category_code"), F.col("name").alias("food"))
    return (food_prices.filter(F.col("value").isNotNull() & F.col("date_from").isNotNull())
            .join(foods, "category_code", "inner"))


def price_weekly_national(food_prices: DataFrame, categories: DataFrame) -> DataFrame:
    """National mean price of each food per observed week, over all its observations."""
    return (named_food_rows(food_prices, categories)
            .groupBy("food", F.col("date_from").alias("week_start"))
            .agg(mean("value", 2).alias("avg_price"), F.count(F.lit(1)).alias("n_obs")))


def price_seasonality(food_prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean over years of the ratio of a month's mean price to its year's mean."""
    monthly = (named_food_rows(food_prices, categories)
               .groupBy("food", F.year("date_from").alias("year"), F.month("date_from").alias("month"))
               .agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n")))
    in_year = Window.partitionBy("food", "year")
    ratios = (monthly
              .withColumn("year_mean", F.sum("s").over(in_year).cast("double") / F.sum("n").over(in_year))
              .filter(F.col("year_mean") != 0)
              .withColumn("ratio", F.col("s").cast("double") / F.col("n") / F.col("year_mean")))
    return ratios.groupBy("food", "month").agg(
        F.avg("ratio").alias("seasonal_index"), F.count(F.lit(1)).alias("n_years"))


def price_volatility(food_prices: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Coefficient of variation of observed prices per food, region and year."""
    rows = priced_rows(food_prices, categories, regions).filter(F.col("value").isNotNull())
    v = F.col("value").cast("double")
    stats = rows.groupBy("food", "region", "year").agg(
        F.count(F.lit(1)).alias("n_obs"), F.avg(v).alias("mean_price"), F.stddev_pop(v).alias("_sd"))
    return (stats.filter(F.col("n_obs") >= 2)
            .select("food", "region", "year", "n_obs", "mean_price",
                    F.when(F.col("mean_price") != 0, F.col("_sd") / F.col("mean_price")).alias("cv")))


def chained_price_index(prices: DataFrame) -> DataFrame:
    """Chain-linked index per food, restarting at 100 after every missing year.

    Linking year-on-year ratios telescopes, so within a chain the index is
    100 times the price over the chain's first price.
    """
    rows = prices.filter(F.col("foodstuff").isNotNull() & F.col("year").isNotNull() & (F.col(PRICE) > 0))
    run = F.col("year") - F.row_number().over(Window.partitionBy("foodstuff").orderBy("year"))
    chains = rows.withColumn("_run", run)
    chain = Window.partitionBy("foodstuff", "_run")
    return chains.select(
        "foodstuff", "year",
        F.min("year").over(chain).alias("chain_start"),
        (F.col(PRICE).cast("double") * 100.0
         / F.min_by(PRICE, "year").over(chain).cast("double")).alias("price_index"))


def price_trend_forecast(prices: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares price trend per food and its value one year past its last year."""
    rows = prices.filter(F.col("foodstuff").isNotNull() & F.col("year").isNotNull() & F.col(PRICE).isNotNull())
    y, x = F.col(PRICE).cast("double"), F.col("year").cast("double")
    fits = rows.groupBy("foodstuff").agg(
        F.count(F.lit(1)).alias("n_years"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), (F.max("year") + 1).alias("forecast_year"))
    return (fits.filter(F.col("n_years") >= min_years)
            .withColumn("forecast", F.col("intercept") + F.col("slope") * F.col("forecast_year")))


def price_anomalies(food_prices: DataFrame, categories: DataFrame, regions: DataFrame,
                    factor: int = 3) -> DataFrame:
    """Observations more than ``factor`` times above or below their cell's lower median.

    The median is an exact aggregate over a value-to-count map, so a cell
    holding many rows of few distinct prices stays small. The per-cell
    medians (one row per food, region and year) are written first, so Spark
    knows their bytes and broadcasts them to the rows as long as they are small.
    """
    shared_dir(food_prices.sparkSession)
    rows = priced_rows(food_prices, categories, regions).filter(F.col("value").isNotNull())
    cells = rows.groupBy(F.col("food").alias("_food"), F.col("region").alias("_region"), F.col("year").alias("_year"))
    medians = measured(cells.agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").cast(decimal(2)).alias("cell_median")))
    on = (rows["food"].eqNullSafe(medians["_food"]) & (rows["region"] == medians["_region"])
          & (rows["year"] == medians["_year"]))
    joined = rows.join(medians, on, "inner").filter(F.col("cell_median") > 0)
    far = (F.col("value") > F.col("cell_median") * factor) | (F.col("value") * factor < F.col("cell_median"))
    return joined.filter(far).select(
        "id", "food", "region", "year", "value", "cell_median",
        (F.col("value").cast("double") / F.col("cell_median").cast("double")).alias("ratio"))


def price_outlier_trim_iterative(food_prices: DataFrame, categories: DataFrame, regions: DataFrame,
                                 sigmas: int = 3) -> DataFrame:
    """Robust mean per cell: drop values beyond ``sigmas`` standard deviations until none go.

    Equal values of a cell always share a fate, so the rows are first folded
    into (cell, value, count). Each round is one distributed aggregate over
    the cells still changing; the test ``(n*v - S)^2 > sigmas^2 * (n*Q - S^2)``
    uses exact decimal sums (S of values, Q of squares), so no floating-point
    rounding decides which value goes. Cells that dropped nothing are final.
    Spark picks the joins by the measured bytes of the sums and of the dropped
    values. Each round's state is checkpointed to the shared checkpoint folder, which
    cuts the lineage and survives lost executors. Rounds continue until no
    cell drops a value; every round removes at least one value, so it ends.
    """
    shared_dir(food_prices.sparkSession)
    keys = ["food", "region", "year"]
    rows = priced_rows(food_prices, categories, regions).filter(F.col("value").isNotNull())
    kept = rows.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("m")).checkpoint()
    start = measured(kept.groupBy(*keys).agg(F.sum("m").alias("n_obs")))
    active = kept
    while True:
        v = F.col("value").cast(T.DecimalType(20, 2))
        sums = active.groupBy(*keys).agg(
            F.sum("m").alias("n"), F.sum(v * F.col("m")).alias("s"), F.sum(v * v * F.col("m")).alias("q"))
        judged = _join_cells(active, sums, keys, "inner")
        spread = F.col("n") * F.col("value") - F.col("s")
        variance_n2 = F.col("n") * F.col("q") - F.col("s") * F.col("s")
        dropped = measured(judged.filter(spread * spread > F.lit(sigmas * sigmas) * variance_n2)
                           .select(*keys, "value"))
        if dropped.isEmpty():
            break
        kept = _join_cells(kept, dropped, keys + ["value"], "left_anti").checkpoint()
        active = _join_cells(kept, dropped.select(*keys).distinct(), keys, "left_semi")
    final = kept.groupBy(*keys).agg(
        F.sum("m").alias("n_kept"),
        (F.sum(F.col("value") * F.col("m")).cast("double") / F.sum("m").cast("double")).alias("trimmed_mean"))
    return _join_cells(start, final, keys, "inner").select(*keys, "n_obs", "n_kept", "trimmed_mean")


def _join_cells(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the right side's keys are renamed first."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{k}" for k in keys])


def price_quantiles_approx(food_prices: DataFrame, categories: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of prices per food and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory per
    group is bounded by ``accuracy`` however many rows the group holds; its
    rank error is at most n / accuracy.
    """
    rows = named_food_rows(food_prices, categories)
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    stats = rows.groupBy("food", F.year("date_from").alias("year")).agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return stats.select("food", "year", "n_values",
                        *[F.col("_q")[i].cast(decimal(2)).alias(c) for i, c in enumerate(["p05", "p50", "p95"])])


def outlet_count_approx(food_prices: DataFrame, regions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate number of distinct outlets per region and year.

    A mergeable HyperLogLog sketch per group (see ``reporter_count_approx``).
    """
    named = regions.filter(F.col("name").isNotNull()).select(
        F.col("code").alias("region_code"), F.col("name").alias("region"))
    rows = food_prices.join(named, "region_code", "inner")
    return rows.groupBy("region", F.year("date_from").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_estimate(F.hll_sketch_agg("outlet_id", lg_k)).alias("n_outlets"))


def late_price_rows(food_prices: DataFrame, categories: DataFrame, max_delay_days: int = 14) -> DataFrame:
    """Observations loaded more than ``max_delay_days`` after their week ended, per food and year."""
    foods = categories.select(F.col("code").alias("category_code"), F.col("name").alias("food"))
    rows = food_prices.join(foods, "category_code", "left")
    late = F.col("loaded_at") > utc_day_start("date_to", max_delay_days)
    delay = utc_days_after("loaded_at", "date_to")
    stats = rows.groupBy("food", F.year("date_from").alias("year")).agg(
        F.count_if(late).alias("n_late"), F.count(F.lit(1)).alias("n_rows"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days_seen"))
    return stats.filter(F.col("n_late") > 0)


# Reference SQL (DuckDB), in the self-join form of the original questions.

_WP = f"w AS ({WAGE_BY_BRANCH_YEAR_SQL}), p0 AS ({PRICE_BY_YEAR_SQL}), " \
      "p AS (SELECT * FROM p0 WHERE year IN (SELECT payroll_year FROM w WHERE payroll_year IS NOT NULL))"

PRICE_LOWEST_YOY_SQL = f"""
WITH {_WP},
t AS (SELECT b.year AS start_year, c.year AS end_year, c.foodstuff,
             b.avg_price_year AS price_start_year, c.avg_price_year AS price_end_year,
             {pct('c.avg_price_year', 'b.avg_price_year')} AS price_decrease_pct
      FROM p c JOIN p b ON c.foodstuff = b.foodstuff AND c.year - 1 = b.year)
SELECT * FROM t WHERE price_decrease_pct IS NOT NULL
ORDER BY price_decrease_pct, foodstuff, end_year LIMIT 1
"""

PRICE_GROWTH_SPAN_SQL = f"""
WITH {_WP}
SELECT c.foodstuff AS item, b.year AS year_start, c.year AS year_end,
       b.avg_price_year AS price_start, c.avg_price_year AS price_end,
       {pct('c.avg_price_year', 'b.avg_price_year')} AS price_increase
FROM p c JOIN p b ON c.foodstuff = b.foodstuff AND c.year - 12 = b.year
WHERE c.avg_price_year IS NOT NULL
"""

_R = f"r AS ({PRICE_BY_REGION_YEAR_SQL})"

PRICE_YOY_BY_REGION_SQL = f"""
WITH {_R}
SELECT c.food, c.region, c.year, c.avg_price, b.avg_price AS prev_avg_price,
       {pct('c.avg_price', 'b.avg_price')} AS price_change_pct
FROM r c JOIN r b ON c.food = b.food AND c.region = b.region AND c.year - 1 = b.year
"""

PRICE_GROWTH_SPAN_BY_REGION_SQL = f"""
WITH {_R}
SELECT c.food, c.region, b.year AS year_start, c.year AS year_end, b.avg_price AS price_start,
       c.avg_price AS price_end, {pct('c.avg_price', 'b.avg_price')} AS price_increase
FROM r c JOIN r b ON c.food = b.food AND c.region = b.region AND c.year - 12 = b.year
WHERE c.avg_price IS NOT NULL
"""

REGIONAL_PRICE_DISPERSION_SQL = f"""
WITH {_R},
x AS (SELECT * FROM r WHERE food IS NOT NULL AND year IS NOT NULL AND avg_price IS NOT NULL),
g AS (SELECT food, year, count(*) AS n_regions, min(avg_price) AS min_price, max(avg_price) AS max_price
      FROM x GROUP BY food, year)
SELECT g.food, g.year, g.n_regions, g.min_price, g.max_price,
       (SELECT min(region COLLATE "C") FROM x WHERE x.food = g.food AND x.year = g.year AND x.avg_price = g.min_price) AS cheapest_region,
       (SELECT min(region COLLATE "C") FROM x WHERE x.food = g.food AND x.year = g.year AND x.avg_price = g.max_price) AS dearest_region,
       {pct('g.max_price', 'g.min_price')} AS spread_pct
FROM g
"""

_NAMED = """n AS (SELECT c.name AS food, p.* FROM food_prices p JOIN food_categories c ON p.category_code = c.code
       WHERE c.name IS NOT NULL AND p.value IS NOT NULL AND p.date_from IS NOT NULL)"""

PRICE_WEEKLY_NATIONAL_SQL = f"""
WITH {_NAMED}
SELECT food, date_from AS week_start, {round_div(f"sum({cents('value')})", "100 * count(*)", 2)} AS avg_price,
       count(*) AS n_obs
FROM n GROUP BY food, date_from
"""

PRICE_SEASONALITY_SQL = f"""
WITH {_NAMED},
m AS (SELECT food, year(date_from) AS y, month(date_from) AS month, sum(value) AS s, count(*) AS k FROM n GROUP BY ALL),
a AS (SELECT food, y, sum(s) / sum(k) AS ym FROM m GROUP BY ALL)
SELECT m.food, CAST(m.month AS INTEGER) AS month, avg((CAST(m.s AS DOUBLE) / m.k) / a.ym) AS seasonal_index,
       count(*) AS n_years
FROM m JOIN a ON m.food = a.food AND m.y = a.y WHERE a.ym <> 0
GROUP BY m.food, m.month
"""

_PRICED = """x AS (SELECT c.name AS food, r.name AS region, CAST(year(p.date_from) AS INTEGER) AS year, p.*
       FROM food_prices p LEFT JOIN food_categories c ON p.category_code = c.code
       JOIN price_regions r ON p.region_code = r.code WHERE r.name IS NOT NULL)"""

PRICE_VOLATILITY_SQL = f"""
WITH {_PRICED}
SELECT food, region, year, count(*) AS n_obs, avg(CAST(value AS DOUBLE)) AS mean_price,
       CASE WHEN avg(CAST(value AS DOUBLE)) <> 0
            THEN stddev_pop(CAST(value AS DOUBLE)) / avg(CAST(value AS DOUBLE)) END AS cv
FROM x WHERE value IS NOT NULL GROUP BY food, region, year HAVING count(*) >= 2
"""

PRICE_ANOMALIES_SQL = f"""
WITH {_PRICED},
v AS (SELECT * FROM x WHERE value IS NOT NULL),
m AS (SELECT food, region, year, CAST(quantile_disc(value, 0.5) AS DECIMAL(18,2)) AS cell_median
      FROM v GROUP BY food, region, year)
SELECT v.id, v.food, v.region, v.year, v.value, m.cell_median,
       CAST(v.value AS DOUBLE) / CAST(m.cell_median AS DOUBLE) AS ratio
FROM v JOIN m ON v.food IS NOT DISTINCT FROM m.food AND v.region = m.region AND v.year = m.year
WHERE m.cell_median > 0 AND (v.value > 3 * m.cell_median OR v.value * 3 < m.cell_median)
"""

CHAINED_PRICE_INDEX_SQL = f"""
WITH p AS ({PRICE_BY_YEAR_SQL}),
x AS (SELECT *, year - row_number() OVER (PARTITION BY foodstuff ORDER BY year) AS run FROM p
      WHERE foodstuff IS NOT NULL AND year IS NOT NULL AND avg_price_year > 0)
SELECT foodstuff, year, min(year) OVER (PARTITION BY foodstuff, run) AS chain_start,
       CAST(avg_price_year AS DOUBLE) * 100.0
       / CAST(first_value(avg_price_year) OVER (PARTITION BY foodstuff, run ORDER BY year) AS DOUBLE) AS price_index
FROM x
"""

PRICE_TREND_FORECAST_SQL = f"""
WITH p AS ({PRICE_BY_YEAR_SQL}),
f AS (SELECT foodstuff, count(*) AS n_years,
             regr_slope(CAST(avg_price_year AS DOUBLE), CAST(year AS DOUBLE)) AS slope,
             regr_intercept(CAST(avg_price_year AS DOUBLE), CAST(year AS DOUBLE)) AS intercept,
             max(year) + 1 AS forecast_year
      FROM p WHERE foodstuff IS NOT NULL AND year IS NOT NULL AND avg_price_year IS NOT NULL GROUP BY foodstuff)
SELECT foodstuff, n_years, slope, intercept, CAST(forecast_year AS INTEGER) AS forecast_year,
       intercept + slope * forecast_year AS forecast
FROM f WHERE n_years >= 3
"""

LATE_PRICE_ROWS_SQL = """
WITH x AS (SELECT c.name AS food, CAST(year(p.date_from) AS INTEGER) AS year, p.*,
                  p.loaded_at > CAST(p.date_to + 14 AS TIMESTAMP) AS late,
                  CAST(date_diff('day', p.date_to, CAST(p.loaded_at AS DATE)) AS INTEGER) AS delay
           FROM food_prices p LEFT JOIN food_categories c ON p.category_code = c.code)
SELECT food, year, count(*) FILTER (WHERE late) AS n_late, count(*) AS n_rows,
       max(delay) FILTER (WHERE late) AS max_delay_days_seen
FROM x GROUP BY food, year HAVING count(*) FILTER (WHERE late) > 0
"""
