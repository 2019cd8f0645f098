"""The mart kept up to date delivery by delivery equals one built from all rows delivered so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from wagebasket.plans import deliveries, marts
from wagebasket.plans import merge as merging
from wagebasket.plans.merge import latest_observations
from wagebasket.plans.payroll import latest_versions
from wagebasket.sources.ingest import classify_payroll, classify_prices
from wagebasket.sources.tables import Sources
from wagebasket.storage.tables import read_table

CUTS = ("2009-06-01", "2015-01-01")


def parts(df, column):
    """The rows before, between and from the cutoffs on, and those up to the end of each part."""
    ends = [F.to_timestamp(F.lit(f"{c} 00:00:00+00:00")) for c in CUTS]
    day = F.col(column)
    return [df.where(day < ends[0]), df.where((day >= ends[0]) & (day < ends[1])), df.where(day >= ends[1])], \
           [df.where(day < ends[0]), df.where(day < ends[1]), df]


def rebuilt(src, payroll, prices):
    paid = latest_versions(classify_payroll(payroll, src.payroll_codes).where("reason is null").drop("reason"))
    priced = latest_observations(classify_prices(prices, src.food_categories).where("reason is null").drop("reason"))
    return marts.wage_by_branch_year(paid, src.industry_branches), marts.price_panel(priced, src.food_categories, src.price_regions)


def test_every_delivery_gives_the_rebuilt_mart_and_a_log_that_replays(spark, odd, tmp_path, monkeypatch):
    src, target, state = Sources(spark, odd), str(tmp_path), {}
    paid, all_paid = parts(src.payroll, "published_at")
    priced, all_priced = parts(src.food_prices, "loaded_at")
    for number in (1, 2, 3):
        if number == 2:  # the run stops after the payroll table has changed
            merge = deliveries.merge_price_observations
            monkeypatch.setattr(deliveries, "merge_price_observations", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                deliveries.apply_delivery(src, target, number, paid[1], priced[1])
            monkeypatch.setattr(deliveries, "merge_price_observations", merge)
        moved = deliveries.apply_delivery(src, target, number, paid[number - 1], priced[number - 1]).collect()
        w, p = rebuilt(src, all_paid[number - 1], all_priced[number - 1])
        assert same_rows(spark_rows(read_table(spark, f"{target}/primary")), spark_rows(marts.wage_price_mart(w, p)))
        for r in moved:
            key = (r.panel, r.name, r.year)
            assert (key in state) == (r.change != "added") and state.get(key) == r.old_value
            state[key] = r.new_value
            if r.change == "removed":
                del state[key]
        want = {("wage", r[0], r[1]): r[2] for r in w.collect()} | {("price", r[0], r[1]): r[2] for r in p.collect()}
        assert state == want
    assert deliveries.apply_delivery(src, target, 4, paid[0], priced[2]).count() == 0
    assert deliveries.change_log(spark, target, 4).count() == sum(deliveries.apply_delivery(src, target, n, paid[0], priced[0]).count() for n in (1, 2, 3))
    with pytest.raises(ValueError):
        deliveries.apply_delivery(src, target, 6, paid[0], priced[0])


@pytest.mark.parametrize("name", ["merge_payroll_revisions", "merge_price_observations"])
def test_a_merge_shuffles_its_rows_once(spark, odd, tmp_path, monkeypatch, name):
    written = []
    monkeypatch.setattr(merging, "write_partitions", lambda df, *_, placed=False: written.append((df, placed)))
    src = Sources(spark, odd)
    getattr(merging, name)(str(tmp_path), src.payroll if "payroll" in name else src.food_prices)
    (rows, placed), = written
    assert placed and rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
