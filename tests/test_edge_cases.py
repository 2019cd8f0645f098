"""Edge cases of the questions, on tiny tables made up for each test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from wagebasket.plans import affordability, economy, marts, prices, wages
from wagebasket.sources.schemas import COUNTRIES, ECONOMIES, FOOD_CATEGORIES, FOOD_PRICES, PRICE_REGIONS
from wagebasket.streaming import weekly

W_SCHEMA = "branch string, payroll_year int, avg_wage_per_branch decimal(18,0)"
P_SCHEMA = "foodstuff string, year int, avg_price_year decimal(18,2)"


def test_null_previous_price_never_wins_the_lowest_change(spark):
    w = spark.createDataFrame([("A", 2006, D(100)), ("A", 2007, D(100))], W_SCHEMA)
    p = spark.createDataFrame([("M", 2006, None), ("M", 2007, D("1.00")),
                               ("K", 2006, D("1.00")), ("K", 2007, D("0.50"))], P_SCHEMA)
    got = prices.price_lowest_yoy(marts.prices_in_wage_years(p, w)).collect()
    assert [(r.foodstuff, r.price_decrease_pct) for r in got] == [("K", D("-50.00"))]


def test_change_that_rounds_to_zero_is_no_change(spark):
    w = spark.createDataFrame([("A", 2000, D(100000)), ("A", 2001, D(100004)),
                               ("B", 2000, D(100004)), ("B", 2001, D(100000))], W_SCHEMA)
    got = {r.branch: (r.salary_increase_pct, r.increase_decrease_of_salary) for r in wages.wage_yoy_trend(w).collect()}
    assert got == {"A": (D("0.00"), "No change"), "B": (D("0.00"), "No change")}
    assert wages.wage_declines(w).count() == 0


def test_gap_of_exactly_the_threshold_is_not_kept(spark):
    item_year = spark.createDataFrame(
        [(2000, D(100), "M", D("1.00")), (2001, D(100), "M", D("1.10")),
         (2000, D(100), "K", D("1.00")), (2001, D(100), "K", D("1.11"))],
        "year int, avg_slr_year decimal(18,0), foodstuff string, avg_price_per_year decimal(18,2)")
    got = [(r.foodstuff, r.raise_diff) for r in affordability.price_wage_gap(item_year).collect()]
    assert got == [("K", D("11.00"))]


def test_equal_and_missing_purchasing_power_answers_appear_once(spark):
    w = spark.createDataFrame([("A", 2006, D(100)), ("A", 2018, D(200))], W_SCHEMA)
    p = spark.createDataFrame([("M", 2006, D("1.00")), ("M", 2018, D("2.00")), ("K", 2006, D("1.00"))], P_SCHEMA)
    power = affordability.purchasing_power(w, p, items=["M", "K"], years=[2006, 2018])
    assert sorted((r.foodstuff, r.payroll_year, r.units) for r in power.collect()) == [
        ("K", 2006, D(100)), ("K", 2018, None), ("M", 2006, D(100)), ("M", 2018, D(100))]
    values = [r.units for r in affordability.purchasing_power_values(power).collect()]
    assert sorted(values, key=lambda v: (v is None, v)) == [D(100), None]


def test_duplicate_country_years_multiply_mart_rows_but_not_booms(spark):
    econ = [("Alpha", 2004, D("100"), 1, None, None, None, None),
            ("Alpha", 2005, D("110"), 1, None, None, None, None),
            ("Alpha", 2005, D("110"), 1, None, None, None, None),
            ("alpha", 2006, D("121"), 1, None, None, None, None)]
    countries = [("Alpha", "XA", "EUROPE", None, "Republic", False, None)]
    growth = marts.gdp_growth_mart(marts.eligible_economies(
        spark.createDataFrame(econ, ECONOMIES), spark.createDataFrame(countries, COUNTRIES)))
    assert sorted((r.country, r.cur_year) for r in growth.collect()) == [
        ("Alpha", 2005), ("Alpha", 2005), ("alpha", 2006), ("alpha", 2006)]
    booms = economy.boom_years(growth, country="ALPHA")
    assert sorted((r.cur_year, r.gdp_growth) for r in booms.collect()) == [(2005, D("10.00")), (2006, D("10.00"))]


def _observation(i, food, region, week, value, loaded):
    start = dt.date.fromisoformat(week)
    return (i, D(value), food, start, start + dt.timedelta(days=6), region, 1, dt.datetime.fromisoformat(loaded))


def _dims(spark):
    cats = spark.createDataFrame([(1, "M", 1.0, "l")], FOOD_CATEGORIES)
    regions = spark.createDataFrame([("R1", "R1")], PRICE_REGIONS)
    return cats, regions


def test_weekly_index_closes_each_week_once_and_sets_late_rows_aside(spark):
    cats, _ = _dims(spark)
    scratch = tempfile.mkdtemp(prefix="wagebasket-weekly-", dir="/tmp")
    batches = [
        [_observation(1, 1, "R1", "2010-01-04", "10.00", "2010-01-11 08:00:00")],
        [_observation(2, 1, None, "2010-01-04", "12.00", "2010-01-20 08:00:00"),
         _observation(3, 1, "R1", "2010-01-11", "20.00", "2010-01-18 08:00:00")],
        # arrives after the first week closed (2010-01-10 + 14 days): set aside, result unchanged
        [_observation(4, 1, "R1", "2010-01-04", "99.00", "2010-02-01 08:00:00")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, FOOD_PRICES).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(FOOD_PRICES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
    for q in weekly.start_weekly_index(stream, cats, f"{scratch}/out", f"{scratch}/ckpt"):
        q.awaitTermination()
    got = sorted((r.week_start.isoformat(), r.avg_price, r.n_obs) for r in weekly.read_weekly_index(spark, f"{scratch}/out").collect())
    assert got == [("2010-01-04", D("11.00"), 2), ("2010-01-11", D("20.00"), 1)]
    closed = {r.week_start.isoformat(): r.closed_in_batch for r in weekly.read_closed_weeks(spark, f"{scratch}/out").collect()}
    assert closed == {"2010-01-04": 2, "2010-01-11": 2}
    late = weekly.read_late_rows(spark, f"{scratch}/out", FOOD_PRICES)
    assert [r.id for r in late.collect()] == [4]


def test_late_row_can_withdraw_a_price_jump_alert(spark):
    cats, regions = _dims(spark)
    scratch = tempfile.mkdtemp(prefix="wagebasket-alerts-", dir="/tmp")
    batches = [
        [_observation(1, 1, "R1", "2010-01-04", "10.00", "2010-01-08 08:00:00"),
         _observation(2, 1, "R1", "2010-01-11", "13.00", "2010-01-15 08:00:00")],
        # a late observation of the second week pulls its mean to 11.50: +15 %, no longer a jump
        [_observation(3, 1, "R1", "2010-01-11", "10.00", "2010-03-01 08:00:00")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, FOOD_PRICES).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(FOOD_PRICES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
    weekly.start_price_jump_alerts(stream, cats, regions, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert weekly.read_alerts(spark, f"{scratch}/out").count() == 0
    log = spark.read.parquet(f"{scratch}/out/alert_log").orderBy("batch_id").collect()
    assert [(r.event, r.change_pct) for r in log] == [("raised", D("30.00")), ("withdrawn", D("30.00"))]


def test_late_rows_do_not_depend_on_the_session_time_zone(spark):
    from compare import spark_rows
    from compare import data_root
    from wagebasket import jobs
    folder = f"{data_root()}/odd"
    utc = spark_rows(jobs.late_price_rows(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = spark_rows(jobs.late_price_rows(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other and sum(utc.values()) > 0


def test_far_dates_are_late_or_on_time_like_any_other(spark):
    import datetime as dt

    from wagebasket.functions.columns import utc_day_start, utc_days_after

    rows = spark.createDataFrame([(dt.date(2040, 1, 1),), (dt.date(9999, 12, 31),)], "d date")
    got = rows.select(utc_days_after(utc_day_start("d", 14), "d").alias("n")).collect()
    assert [r.n for r in got] == [14, 14]


def test_small_basket_quantities_count_in_full(spark):
    from decimal import Decimal

    from wagebasket.plans.affordability import food_basket_cost

    wages = spark.createDataFrame([("A", 2010, Decimal(100))], "branch string, payroll_year int, avg_wage_per_branch decimal(18,2)")
    prices = spark.createDataFrame([("saffron", 2010, Decimal(30000))], "foodstuff string, year int, avg_price_year decimal(18,2)")
    assert [float(r.basket_cost) for r in food_basket_cost(wages, prices, {"saffron": 0.00004}).collect()] == [1.20]
