"""Questions 2 and 4: how much food a wage buys, and when prices outgrew wages.

The national wage of a year is carried as the sum and count of its branch
wages, so a ratio to a price is one exact division of unrounded figures. The
branch x food comparisons join the two small panels on year; their size is
branches x foods x years by definition and does not grow with the raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagebasket.functions.columns import decimal, div_round, mean, pct_change
from wagebasket.functions.sqltext import cents, pct, round_div
from wagebasket.operators.panel import prior
from wagebasket.plans.marts import PRICE_BY_YEAR_SQL, WAGE_BY_BRANCH_YEAR_SQL, wage_years
from wagebasket.plans.wages import WAGE, national_wage_sums

# Default foods and years of the purchasing-power question: the milk and the
# bread of the basket, in the first and last years with both wages and prices.
PURCHASING_POWER_ITEMS = ("Mléko farmářské 1,5 %", "Chléb kváskový se semínky")
PURCHASING_POWER_YEARS = (2006, 2018)


def purchasing_power(wages: DataFrame, prices: DataFrame, items: Sequence[str] = PURCHASING_POWER_ITEMS,
                     years: Sequence[int] = PURCHASING_POWER_YEARS) -> DataFrame:
    """Whole units of each item that the unrounded national mean wage buys in each year.

    Every item-year of the parameters gets a row; it is NULL when the year has
    no wages or the item no price.
    """
    spark = wages.sparkSession
    grid = (spark.range(1)
            .select(F.explode(F.array(*[F.lit(i) for i in items])).alias("foodstuff"))
            .select("foodstuff", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("payroll_year")))
    sums = national_wage_sums(wages).withColumnRenamed("year", "payroll_year")
    p = prices.select("foodstuff", F.col("year").alias("payroll_year"), "avg_price_year")
    joined = grid.join(sums, "payroll_year", "left").join(p, ["foodstuff", "payroll_year"], "left")
    units = F.when(F.col("wage_n") > 0,
                   div_round(F.col("wage_sum"), F.col("wage_n") * F.col("avg_price_year"), 0))
    return joined.select("foodstuff", "payroll_year", units.alias("units"))


def purchasing_power_values(power: DataFrame) -> DataFrame:
    """The distinct unit counts, as one unlabelled column."""
    return power.select("units").distinct()


def wage_price_by_item_year(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Rounded national mean wage beside each non-NULL national price of a wage year."""
    yearly = (wages.filter(F.col("payroll_year").isNotNull())
              .groupBy(F.col("payroll_year").alias("year")).agg(mean(WAGE, 0).alias("avg_slr_year")))
    p = prices.filter(F.col("avg_price_year").isNotNull())
    return yearly.join(p, "year", "inner").select(
        "year", "avg_slr_year", "foodstuff", F.col("avg_price_year").alias("avg_price_per_year"))


def _price_wage_pairs(item_year: DataFrame) -> DataFrame:
    """Each food's price growth and the national wage growth between consecutive years."""
    pairs = prior(item_year, ["foodstuff"], "year", ["avg_price_per_year", "avg_slr_year"])
    return pairs.select(
        "foodstuff",
        F.col("avg_price_per_year").alias("price"),
        F.col("prev_avg_price_per_year").alias("prev_price"),
        "year",
        F.col("prev_year").alias("previous"),
        F.col("avg_slr_year").alias("salary"),
        F.col("prev_avg_slr_year").alias("prev_salary"),
        pct_change("avg_price_per_year", "prev_avg_price_per_year").alias("price_raise_pct"),
        pct_change("avg_slr_year", "prev_avg_slr_year").alias("salary_raise_pct"),
    ).withColumn("raise_diff", (F.col("price_raise_pct") - F.col("salary_raise_pct")).cast(decimal(2)))


def price_wage_gap(item_year: DataFrame, threshold: float = 10) -> DataFrame:
    """Food-years whose price growth beats national wage growth by more than ``threshold`` points."""
    return _price_wage_pairs(item_year).filter(F.col("raise_diff") > threshold).orderBy("year", F.desc("raise_diff"))


def food_inflation_by_year(item_year: DataFrame, threshold: float = 10) -> DataFrame:
    """Mean price growth over all foods, every food counting once, against national wage growth per year.

    ``exceeds`` marks years in which food outgrew wages by more than ``threshold`` points; other years stay.
    """
    gap = (F.col("food_inflation_pct") - F.col("salary_raise_pct")).cast(decimal(2))
    return (_price_wage_pairs(item_year).groupBy("year")
            .agg(F.count("price_raise_pct").alias("n_foods"), mean("price_raise_pct", 2).alias("food_inflation_pct"),
                 F.max("salary_raise_pct").alias("salary_raise_pct"))
            .withColumn("gap", gap).withColumn("exceeds", F.col("gap") > threshold))


def price_wage_gap_by_branch(wages: DataFrame, prices: DataFrame, threshold: float = 10) -> DataFrame:
    """Branch, food and year triples whose price growth beats the branch's wage growth.

    The threshold test refers to both sides, so Catalyst evaluates it inside
    the join on year: candidate pairs that fail it are never materialised.
    Both sides are small panels (branches x years, foods x years).
    """
    w = prior(wages, ["branch"], "payroll_year", [WAGE]).select(
        "branch", "payroll_year", WAGE, pct_change(WAGE, f"prev_{WAGE}").alias("salary_raise"))
    p = prior(prices, ["foodstuff"], "year", ["avg_price_year"]).select(
        F.col("year").alias("payroll_year"), "foodstuff",
        pct_change("avg_price_year", "prev_avg_price_year").alias("price_raise"))
    out = w.join(p, "payroll_year", "inner").select(
        "branch", "payroll_year", WAGE, "foodstuff", "price_raise", "salary_raise",
        (F.col("price_raise") - F.col("salary_raise")).cast(decimal(2)).alias("diff"))
    return out.filter(F.col("diff") > threshold).orderBy(F.desc("diff"), "payroll_year")


def affordability_panel(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Units of every food that each branch's mean wage buys, per year."""
    w = wages.filter(F.col("branch").isNotNull() & F.col(WAGE).isNotNull())
    p = prices.filter(F.col("foodstuff").isNotNull() & F.col("avg_price_year").isNotNull()).select(
        F.col("year").alias("payroll_year"), "foodstuff", "avg_price_year")
    return w.join(p, "payroll_year", "inner").select(
        "branch", "payroll_year", "foodstuff", div_round(WAGE, "avg_price_year", 0).alias("units"))


def affordability_change(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Units the national mean wage bought in each food's first and last comparable year.

    The change compares the exact quotients ``S / (n * p)``, cross-multiplied
    so that the only division is the final one.
    """
    sums = national_wage_sums(wages)
    p = prices.filter(F.col("foodstuff").isNotNull() & F.col("avg_price_year").isNotNull()
                      & (F.col("avg_price_year") != 0))
    years = p.join(sums, "year", "inner")
    point = F.struct("wage_sum", "wage_n", "avg_price_year")
    ends = years.groupBy("foodstuff").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by(point, "year").alias("f"), F.max_by(point, "year").alias("l"))
    sf, nf, pf = F.col("f.wage_sum"), F.col("f.wage_n"), F.col("f.avg_price_year")
    sl, nl, pl = F.col("l.wage_sum"), F.col("l.wage_n"), F.col("l.avg_price_year")
    num = (sl * nf * pf - sf * nl * pl) * 100
    change = F.when((nf > 0) & (nl > 0), div_round(num, sf * nl * pl, 2))
    return ends.select("foodstuff", "first_year", "last_year",
                       _units(sf, nf, pf).alias("units_first"), _units(sl, nl, pl).alias("units_last"),
                       change.alias("change_pct"))


def _units(wage_sum, wage_n, price):
    return F.when(wage_n > 0, div_round(wage_sum, wage_n * price, 0))


def basket_years(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Years with wages and at least one national price."""
    return prices.select("year").distinct().join(wage_years(wages), "year", "inner")


def default_basket(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """One unit of every food priced in every basket year.

    The number of years is attached with a window over the per-food counts
    and the years, a table of foods plus years rows.
    """
    years = basket_years(wages, prices)
    priced = (prices.filter(F.col("foodstuff").isNotNull() & F.col("avg_price_year").isNotNull())
              .join(years, "year", "left_semi")
              .groupBy("foodstuff").agg(F.count(F.lit(1)).alias("n_years")))
    stacked = (priced.select("foodstuff", "n_years", F.lit(None).cast("int").alias("year"))
               .unionByName(years.select(F.lit(None).cast("string").alias("foodstuff"),
                                         F.lit(None).cast("long").alias("n_years"), "year")))
    stacked = stacked.withColumn("_all_years", F.count("year").over(Window.partitionBy()))
    return (stacked.filter(F.col("foodstuff").isNotNull() & (F.col("n_years") == F.col("_all_years")))
            .select("foodstuff", F.lit(1).cast(decimal(4)).alias("quantity")))


def food_basket_cost(wages: DataFrame, prices: DataFrame, basket: Mapping[str, float | Decimal] | None = None) -> DataFrame:
    """Yearly cost of a basket of foods at national prices.

    With no basket given, the basket is one unit of every food priced in all
    years. A year in which a basket food has no price gets a NULL cost.
    """
    spark = wages.sparkSession
    years = basket_years(wages, prices)
    if basket is None:
        items = default_basket(wages, prices)
        size = None
    else:
        exact = {k: Decimal(str(v)) for k, v in basket.items()}
        scale = max((max(0, -q.as_tuple().exponent) for q in exact.values()), default=0)
        whole = max((max(1, q.adjusted() + 1) for q in exact.values()), default=1)
        items = spark.createDataFrame(list(exact.items()), T.StructType([
            T.StructField("foodstuff", T.StringType()), T.StructField("quantity", T.DecimalType(whole + scale, scale))]))
        size = len(basket)
    priced = (prices.filter(F.col("avg_price_year").isNotNull())
              .join(items, "foodstuff", "inner")
              .groupBy("year").agg(F.sum(F.col("avg_price_year") * F.col("quantity")).alias("_cost"),
                                   F.count(F.lit(1)).alias("n_priced")))
    out = years.join(priced, "year", "left").withColumn("n_priced", F.coalesce("n_priced", F.lit(0)))
    cost = F.col("_cost") if size is None else F.when(F.col("n_priced") == size, F.col("_cost"))
    return out.select("year", F.round(cost, 2).cast(decimal(2, 38)).alias("basket_cost"), "n_priced")


def basket_affordability_by_branch(wages: DataFrame, cost: DataFrame) -> DataFrame:
    """How many baskets each branch's mean wage buys per year."""
    w = wages.filter(F.col("branch").isNotNull() & F.col(WAGE).isNotNull())
    c = cost.filter(F.col("basket_cost").isNotNull() & (F.col("basket_cost") != 0)).select(
        F.col("year").alias("payroll_year"), "basket_cost")
    return w.join(c, "payroll_year", "inner").select(
        "branch", "payroll_year", WAGE, "basket_cost", div_round(WAGE, "basket_cost", 2).alias("baskets"))


def real_wage_index(wages: DataFrame, cost: DataFrame) -> DataFrame:
    """The national mean wage measured in food baskets, indexed to 100 in the first comparable year.

    Comparable years have wages and a non-zero basket cost. The index compares
    the exact quotients ``S / (n * C)`` (wage sum, branch count, basket cost),
    cross-multiplied with the first year's so that the only division is the last.
    The first year is attached with a window over the comparable years, one
    row per calendar year.
    """
    sums = national_wage_sums(wages).filter(F.col("wage_n") > 0)
    c = cost.filter(F.col("basket_cost").isNotNull() & (F.col("basket_cost") != 0))
    years = sums.join(c.select("year", "basket_cost"), "year", "inner")
    first = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    point = F.first(F.struct("wage_sum", "wage_n", "basket_cost")).over(first)
    years = years.withColumn("_f", point)
    s0, n0, c0 = F.col("_f.wage_sum"), F.col("_f.wage_n"), F.col("_f.basket_cost")
    index = div_round(F.col("wage_sum") * n0 * c0 * 100, F.col("wage_n") * F.col("basket_cost") * s0, 2)
    return years.select(
        "year", div_round("wage_sum", "wage_n", 0).alias("avg_wage"), "basket_cost",
        div_round(F.col("wage_sum"), F.col("wage_n") * F.col("basket_cost"), 2).alias("baskets"),
        index.alias("real_wage_index"))


def branch_purchasing_power_change(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Per branch and food: units bought in their first and last comparable year, and the change.

    Comparable years have the branch's wage and a non-zero price of the food.
    The change compares the exact quotients ``wage / price``.
    """
    w = wages.filter(F.col("branch").isNotNull() & F.col(WAGE).isNotNull())
    p = prices.filter(F.col("foodstuff").isNotNull() & F.col("avg_price_year").isNotNull()
                      & (F.col("avg_price_year") != 0)).select(
        F.col("year").alias("payroll_year"), "foodstuff", "avg_price_year")
    point = F.struct(F.col(WAGE).alias("w"), F.col("avg_price_year").alias("p"))
    ends = w.join(p, "payroll_year", "inner").groupBy("branch", "foodstuff").agg(
        F.min("payroll_year").alias("first_year"), F.max("payroll_year").alias("last_year"),
        F.min_by(point, "payroll_year").alias("f"), F.max_by(point, "payroll_year").alias("l"))
    wf, pf, wl, pl = F.col("f.w"), F.col("f.p"), F.col("l.w"), F.col("l.p")
    return ends.select(
        "branch", "foodstuff", "first_year", "last_year",
        div_round(wf, pf, 0).alias("units_first"), div_round(wl, pl, 0).alias("units_last"),
        div_round((wl * pf - wf * pl) * 100, wf * pl, 2).alias("change_pct"))


# Reference SQL (DuckDB).

_WP = f"w AS ({WAGE_BY_BRANCH_YEAR_SQL}), p AS ({PRICE_BY_YEAR_SQL})"
_NAT = ("nat AS (SELECT payroll_year AS year, sum(" + cents("avg_wage_per_branch", 0)
        + ") AS s, count(avg_wage_per_branch) AS n FROM w WHERE payroll_year IS NOT NULL GROUP BY payroll_year)")

PURCHASING_POWER_SQL = f"""
WITH {_WP}, {_NAT},
g AS (SELECT * FROM (VALUES ('Mléko farmářské 1,5 %'), ('Chléb kváskový se semínky')) i(foodstuff),
                    (VALUES (2006), (2018)) y(payroll_year))
SELECT g.foodstuff, g.payroll_year,
       CASE WHEN nat.n > 0 THEN {round_div('nat.s * 100', 'nat.n * ' + cents('p.avg_price_year'), 0)} END AS units
FROM g LEFT JOIN nat ON nat.year = g.payroll_year
LEFT JOIN p ON p.foodstuff = g.foodstuff AND p.year = g.payroll_year
"""

PURCHASING_POWER_VALUES_SQL = f"SELECT DISTINCT units FROM ({PURCHASING_POWER_SQL})"

WAGE_PRICE_BY_ITEM_YEAR_SQL = f"""
WITH {_WP}, {_NAT}
SELECT nat.year, {round_div('nat.s', 'nat.n', 0)} AS avg_slr_year, p.foodstuff, p.avg_price_year AS avg_price_per_year
FROM nat JOIN p ON p.year = nat.year WHERE p.avg_price_year IS NOT NULL
"""

_PAIRS = f"""
WITH v AS ({WAGE_PRICE_BY_ITEM_YEAR_SQL}),
t AS (SELECT c.foodstuff, c.avg_price_per_year AS price, b.avg_price_per_year AS prev_price, c.year,
             b.year AS previous, c.avg_slr_year AS salary, b.avg_slr_year AS prev_salary,
             {pct('c.avg_price_per_year', 'b.avg_price_per_year')} AS price_raise_pct,
             {pct('c.avg_slr_year', 'b.avg_slr_year', 0)} AS salary_raise_pct
      FROM v c JOIN v b ON c.foodstuff = b.foodstuff AND c.year - 1 = b.year)
"""

PRICE_WAGE_GAP_SQL = f"""{_PAIRS}
SELECT *, CAST(price_raise_pct - salary_raise_pct AS DECIMAL(18,2)) AS raise_diff FROM t
WHERE price_raise_pct - salary_raise_pct > 10
"""

FOOD_INFLATION_BY_YEAR_SQL = f"""{_PAIRS},
g AS (SELECT year, count(price_raise_pct) AS n_foods,
             {round_div('sum(' + cents('price_raise_pct') + ')', '100 * count(price_raise_pct)', 2)} AS food_inflation_pct,
             max(salary_raise_pct) AS salary_raise_pct
      FROM t GROUP BY year)
SELECT *, CAST(food_inflation_pct - salary_raise_pct AS DECIMAL(18,2)) AS gap, food_inflation_pct - salary_raise_pct > 10 AS exceeds
FROM g
"""

PRICE_WAGE_GAP_BY_BRANCH_SQL = f"""
WITH {_WP},
wp AS (SELECT c.branch, c.payroll_year, c.avg_wage_per_branch,
              {pct('c.avg_wage_per_branch', 'b.avg_wage_per_branch', 0)} AS salary_raise
       FROM w c JOIN w b ON c.branch = b.branch AND c.payroll_year - 1 = b.payroll_year),
pp AS (SELECT c.foodstuff, c.year, {pct('c.avg_price_year', 'b.avg_price_year')} AS price_raise
       FROM p c JOIN p b ON c.foodstuff = b.foodstuff AND c.year - 1 = b.year)
SELECT wp.branch, wp.payroll_year, wp.avg_wage_per_branch, pp.foodstuff, pp.price_raise, wp.salary_raise,
       CAST(pp.price_raise - wp.salary_raise AS DECIMAL(18,2)) AS diff
FROM wp JOIN pp ON pp.year = wp.payroll_year
WHERE pp.price_raise - wp.salary_raise > 10
"""

AFFORDABILITY_PANEL_SQL = f"""
WITH {_WP}
SELECT w.branch, w.payroll_year, p.foodstuff,
       {round_div(cents('w.avg_wage_per_branch', 0) + ' * 100', cents('p.avg_price_year'), 0)} AS units
FROM w JOIN p ON p.year = w.payroll_year
WHERE w.branch IS NOT NULL AND w.avg_wage_per_branch IS NOT NULL
  AND p.foodstuff IS NOT NULL AND p.avg_price_year IS NOT NULL
"""

AFFORDABILITY_CHANGE_SQL = f"""
WITH {_WP}, {_NAT},
y AS (SELECT p.foodstuff, p.year, nat.s, nat.n, {cents('p.avg_price_year')} AS pc FROM p JOIN nat ON nat.year = p.year
      WHERE p.foodstuff IS NOT NULL AND p.avg_price_year IS NOT NULL AND p.avg_price_year <> 0),
e AS (SELECT foodstuff, min(year) AS first_year, max(year) AS last_year,
             arg_min(s, year) AS sf, arg_min(n, year) AS nf, arg_min(pc, year) AS pf,
             arg_max(s, year) AS sl, arg_max(n, year) AS nl, arg_max(pc, year) AS pl
      FROM y GROUP BY foodstuff)
SELECT foodstuff, first_year, last_year,
       CASE WHEN nf > 0 THEN {round_div('sf * 100', 'nf * pf', 0)} END AS units_first,
       CASE WHEN nl > 0 THEN {round_div('sl * 100', 'nl * pl', 0)} END AS units_last,
       CASE WHEN nf > 0 AND nl > 0 THEN {round_div('(sl * nf * pf - sf * nl * pl) * 100', 'sf * nl * pl', 2)} END AS change_pct
FROM e
"""

_YEARS = "yrs AS (SELECT DISTINCT p.year FROM p WHERE p.year IN (SELECT payroll_year FROM w))"

FOOD_BASKET_COST_SQL = f"""
WITH {_WP}, {_YEARS},
b AS (SELECT foodstuff FROM p WHERE foodstuff IS NOT NULL AND avg_price_year IS NOT NULL
        AND year IN (SELECT year FROM yrs)
      GROUP BY foodstuff HAVING count(*) = (SELECT count(*) FROM yrs)),
c AS (SELECT p.year, sum(p.avg_price_year) AS cost, count(*) AS n FROM p JOIN b ON p.foodstuff = b.foodstuff
      WHERE p.avg_price_year IS NOT NULL GROUP BY p.year)
SELECT yrs.year, CAST(c.cost AS DECIMAL(38,2)) AS basket_cost, coalesce(c.n, 0) AS n_priced
FROM yrs LEFT JOIN c ON c.year = yrs.year
"""

BASKET_AFFORDABILITY_BY_BRANCH_SQL = f"""
WITH {_WP}, bc AS ({FOOD_BASKET_COST_SQL})
SELECT w.branch, w.payroll_year, w.avg_wage_per_branch, bc.basket_cost,
       {round_div(cents('w.avg_wage_per_branch', 0) + ' * 100', cents('bc.basket_cost'), 2)} AS baskets
FROM w JOIN bc ON bc.year = w.payroll_year
WHERE w.branch IS NOT NULL AND w.avg_wage_per_branch IS NOT NULL AND bc.basket_cost IS NOT NULL AND bc.basket_cost <> 0
"""

REAL_WAGE_INDEX_SQL = f"""
WITH {_WP}, {_NAT}, bc AS ({FOOD_BASKET_COST_SQL}),
y AS (SELECT nat.year, nat.s, nat.n, {cents('bc.basket_cost')} AS c, bc.basket_cost
      FROM nat JOIN bc ON bc.year = nat.year WHERE nat.n > 0 AND bc.basket_cost IS NOT NULL AND bc.basket_cost <> 0),
f AS (SELECT * FROM y ORDER BY year LIMIT 1)
SELECT y.year, {round_div('y.s', 'y.n', 0)} AS avg_wage, y.basket_cost,
       {round_div('y.s * 100', 'y.n * y.c', 2)} AS baskets,
       {round_div('y.s * f.n * f.c * 100', 'y.n * y.c * f.s', 2)} AS real_wage_index
FROM y, f
"""

BRANCH_PURCHASING_POWER_CHANGE_SQL = f"""
WITH {_WP},
j AS (SELECT w.branch, p.foodstuff, w.payroll_year, {cents('w.avg_wage_per_branch', 0)} AS wg,
             {cents('p.avg_price_year')} AS pc
      FROM w JOIN p ON p.year = w.payroll_year
      WHERE w.branch IS NOT NULL AND w.avg_wage_per_branch IS NOT NULL AND p.foodstuff IS NOT NULL
        AND p.avg_price_year IS NOT NULL AND p.avg_price_year <> 0),
e AS (SELECT branch, foodstuff, min(payroll_year) AS first_year, max(payroll_year) AS last_year,
             arg_min(wg, payroll_year) AS wf, arg_min(pc, payroll_year) AS pf,
             arg_max(wg, payroll_year) AS wl, arg_max(pc, payroll_year) AS pl
      FROM j GROUP BY branch, foodstuff)
SELECT branch, foodstuff, first_year, last_year, {round_div('wf * 100', 'pf', 0)} AS units_first,
       {round_div('wl * 100', 'pl', 0)} AS units_last,
       {round_div('(wl * pf - wf * pl) * 100', 'wf * pl', 2)} AS change_pct
FROM e
"""
