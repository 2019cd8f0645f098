"""Properties over random panels: calendar pairing, partitioning independence and roll-up sums.

The panels are generated for the test: random branches (some NULL), years with
gaps, and wages that may be NULL or zero.
"""

from __future__ import annotations

from decimal import Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagebasket.operators.panel import prior
from wagebasket.plans import marts, wages

SCHEMA = "branch string, payroll_year int, avg_wage_per_branch decimal(18,0)"

panels = st.dictionaries(
    keys=st.tuples(st.sampled_from(["A", "B", "C", None]), st.integers(2000, 2012)),
    values=st.one_of(st.none(), st.integers(0, 500).map(Decimal)),
    max_size=30,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _panel(spark, cells):
    return spark.createDataFrame([(b, y, w) for (b, y), w in cells.items()], SCHEMA)


@SETTINGS
@given(cells=panels, offset=st.sampled_from([1, 2, 5]))
def test_calendar_pairing_equals_self_join(spark, cells, offset):
    w = _panel(spark, cells)
    got = prior(w, ["branch"], "payroll_year", ["avg_wage_per_branch"], offset=offset)
    got = sorted((r.branch, r.payroll_year, r.avg_wage_per_branch, r.prev_avg_wage_per_branch) for r in got.collect())
    want = sorted((b, y, v, cells[(b, y - offset)]) for (b, y), v in cells.items()
                  if b is not None and (b, y - offset) in cells)
    assert got == want


@SETTINGS
@given(cells=panels, parts=st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, cells, parts):
    w = _panel(spark, cells)
    shuffled = w.repartition(parts, F.rand(seed=parts))
    for fn in (wages.wage_yoy_trend, wages.wage_growth_national_matched, wages.wage_declines):
        assert sorted(map(tuple, fn(w).collect())) == sorted(map(tuple, fn(shuffled).collect()))


@SETTINGS
@given(cells=panels)
def test_decline_rollups_sum_to_declines(spark, cells):
    declines = wages.wage_declines(_panel(spark, cells))
    n = declines.count()
    per_year = wages.wage_declines_per_year(declines).agg(F.sum("count_of_branches_with_salary_decrease")).first()[0]
    per_branch = wages.wage_declines_per_branch(declines).agg(
        F.sum("frequency_of_salary_decrease_in_branch")).first()[0]
    assert (per_year or 0) == (per_branch or 0) == n


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-10**6, 10**6)), min_size=1, max_size=8))
def test_staged_mean_counts_null_values_as_zero(spark, values):
    rows = [(i, None if v is None else Decimal(v) / 100, 5958, 200, 100, "A", 2001, 1, 1, None)
            for i, v in enumerate(values)]
    payroll = spark.createDataFrame(
        rows, "id bigint, value decimal(18,2), value_type_code int, unit_code int, calculation_code int, "
              "industry_branch_code string, payroll_year int, payroll_quarter int, reporter_id bigint, "
              "published_at timestamp")
    branches = spark.createDataFrame([("A", "A")], "code string, name string")
    got = marts.wage_by_branch_year(payroll, branches).first().avg_wage_per_branch
    known = [Decimal(v) / 100 for v in values if v is not None]
    if not known:
        assert got is None
    else:
        exact = sum(known) / len(values)
        assert abs(got - exact) <= Decimal("0.5")
        assert got == exact.quantize(Decimal(1), rounding="ROUND_HALF_UP")


money = st.decimals(min_value=Decimal("-9999999999999.99"), max_value=Decimal("9999999999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


@SETTINGS
@given(pairs=st.lists(st.tuples(money, money), min_size=1, max_size=20), places=st.sampled_from([0, 2]))
def test_div_round_is_exact_half_away_from_zero(spark, pairs, places):
    from wagebasket.functions.columns import div_round
    # Include exact half-way cases: n / d = k + 0.5 units.
    pairs = pairs + [(Decimal("0.05"), Decimal("0.10")), (Decimal("-2.50"), Decimal("2.00")), (Decimal("1.005"), 1)]
    df = spark.createDataFrame([(n, Decimal(d)) for n, d in pairs], "n decimal(18,3), d decimal(18,2)")
    got = [r.q for r in df.select(div_round("n", "d", places, scale=3).alias("q")).collect()]
    unit = Decimal(1).scaleb(-places)
    with localcontext() as ctx:
        ctx.prec = 60
        want = [None if Decimal(d) == 0 else (Decimal(n) / Decimal(d)).quantize(unit, rounding="ROUND_HALF_UP")
                for n, d in pairs]
    assert got == want
