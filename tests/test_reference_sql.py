"""Every query with reference SQL gives the same multiset of rows in Spark and DuckDB.

Runs on the small, the medium and the deliberately dirty copy of the tables
(NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from compare import data_root, diff, duck, duck_rows, same_rows, spark_rows
from wagebasket import jobs
from wagebasket.plans import affordability, economy, hindsight, marts, payroll, prices, publish, sensitivity, summary, wages
from wagebasket.sources import ingest

CASES = {
    "wage_by_branch_year": (jobs.wage_by_branch_year, marts.WAGE_BY_BRANCH_YEAR_SQL),
    "price_by_region_year": (jobs.price_by_region_year, marts.PRICE_BY_REGION_YEAR_SQL),
    "price_by_year": (jobs.price_by_year, marts.PRICE_BY_YEAR_SQL),
    "primary_mart": (jobs.primary_mart, marts.PRIMARY_MART_SQL),
    "eligible_economies": (jobs.eligible_economies, marts.ELIGIBLE_ECONOMIES_SQL),
    "secondary_mart": (jobs.secondary_mart, marts.SECONDARY_MART_SQL),
    "wage_growth_national_lead": (jobs.wage_growth_national_lead, wages.WAGE_GROWTH_NATIONAL_LEAD_SQL),
    "wage_growth_national_matched": (jobs.wage_growth_national_matched, wages.WAGE_GROWTH_NATIONAL_MATCHED_SQL),
    "wage_growth_span": (jobs.wage_growth_span, wages.WAGE_GROWTH_SPAN_SQL),
    "wage_yoy_trend": (jobs.wage_yoy_trend, wages.WAGE_YOY_TREND_SQL),
    "wage_declines": (jobs.wage_declines, wages.WAGE_DECLINES_SQL),
    "wage_declines_ranked": (jobs.wage_declines_ranked, wages.WAGE_DECLINES_RANKED_SQL),
    "wage_declines_per_year": (jobs.wage_declines_per_year, wages.WAGE_DECLINES_PER_YEAR_SQL),
    "wage_declines_per_branch": (jobs.wage_declines_per_branch, wages.WAGE_DECLINES_PER_BRANCH_SQL),
    "wage_decline_streaks": (jobs.wage_decline_streaks, wages.WAGE_DECLINE_STREAKS_SQL),
    "wage_rank_by_year": (jobs.wage_rank_by_year, wages.WAGE_RANK_BY_YEAR_SQL),
    "wage_dispersion_by_year": (jobs.wage_dispersion_by_year, wages.WAGE_DISPERSION_BY_YEAR_SQL),
    "wage_growth_cagr": (jobs.wage_growth_cagr, wages.WAGE_GROWTH_CAGR_SQL),
    "wage_trend_forecast": (jobs.wage_trend_forecast, wages.WAGE_TREND_FORECAST_SQL),
    "purchasing_power": (jobs.purchasing_power, affordability.PURCHASING_POWER_SQL),
    "purchasing_power_values": (jobs.purchasing_power_values, affordability.PURCHASING_POWER_VALUES_SQL),
    "wage_price_by_item_year": (jobs.wage_price_by_item_year, affordability.WAGE_PRICE_BY_ITEM_YEAR_SQL),
    "price_wage_gap": (jobs.price_wage_gap, affordability.PRICE_WAGE_GAP_SQL),
    "price_wage_gap_by_branch": (jobs.price_wage_gap_by_branch, affordability.PRICE_WAGE_GAP_BY_BRANCH_SQL),
    "affordability_panel": (jobs.affordability_panel, affordability.AFFORDABILITY_PANEL_SQL),
    "affordability_change": (jobs.affordability_change, affordability.AFFORDABILITY_CHANGE_SQL),
    "food_basket_cost": (jobs.food_basket_cost, affordability.FOOD_BASKET_COST_SQL),
    "basket_affordability_by_branch": (jobs.basket_affordability_by_branch,
                                       affordability.BASKET_AFFORDABILITY_BY_BRANCH_SQL),
    "real_wage_index": (jobs.real_wage_index, affordability.REAL_WAGE_INDEX_SQL),
    "branch_purchasing_power_change": (jobs.branch_purchasing_power_change,
                                       affordability.BRANCH_PURCHASING_POWER_CHANGE_SQL),
    "price_lowest_yoy": (jobs.price_lowest_yoy, prices.PRICE_LOWEST_YOY_SQL),
    "price_growth_span": (jobs.price_growth_span, prices.PRICE_GROWTH_SPAN_SQL),
    "price_yoy_by_region": (jobs.price_yoy_by_region, prices.PRICE_YOY_BY_REGION_SQL),
    "price_growth_span_by_region": (jobs.price_growth_span_by_region, prices.PRICE_GROWTH_SPAN_BY_REGION_SQL),
    "regional_price_dispersion": (jobs.regional_price_dispersion, prices.REGIONAL_PRICE_DISPERSION_SQL),
    "price_weekly_national": (jobs.price_weekly_national, prices.PRICE_WEEKLY_NATIONAL_SQL),
    "price_seasonality": (jobs.price_seasonality, prices.PRICE_SEASONALITY_SQL),
    "price_volatility": (jobs.price_volatility, prices.PRICE_VOLATILITY_SQL),
    "price_anomalies": (jobs.price_anomalies, prices.PRICE_ANOMALIES_SQL),
    "chained_price_index": (jobs.chained_price_index, prices.CHAINED_PRICE_INDEX_SQL),
    "price_trend_forecast": (jobs.price_trend_forecast, prices.PRICE_TREND_FORECAST_SQL),
    "late_price_rows": (jobs.late_price_rows, prices.LATE_PRICE_ROWS_SQL),
    "boom_years": (jobs.boom_years, economy.BOOM_YEARS_SQL),
    "gdp_wage_same_year": (jobs.gdp_wage_same_year, economy.GDP_WAGE_SAME_YEAR_SQL),
    "gdp_wage_next_year": (jobs.gdp_wage_next_year, economy.GDP_WAGE_NEXT_YEAR_SQL),
    "gdp_price_same_year": (jobs.gdp_price_same_year, economy.GDP_PRICE_SAME_YEAR_SQL),
    "gdp_price_next_year": (jobs.gdp_price_next_year, economy.GDP_PRICE_NEXT_YEAR_SQL),
    "economies_dedup": (jobs.economies_dedup, economy.ECONOMIES_DEDUP_SQL),
    "gdp_growth_all_countries": (jobs.gdp_growth_all_countries, economy.GDP_GROWTH_ALL_COUNTRIES_SQL),
    "gdp_growth_by_continent": (jobs.gdp_growth_by_continent, economy.GDP_GROWTH_BY_CONTINENT_SQL),
    "gdp_per_capita_panel": (jobs.gdp_per_capita_panel, economy.GDP_PER_CAPITA_PANEL_SQL),
    "gini_change_by_country": (jobs.gini_change_by_country, economy.GINI_CHANGE_BY_COUNTRY_SQL),
    "country_match_report": (jobs.country_match_report, economy.COUNTRY_MATCH_REPORT_SQL),
    "gdp_wage_correlation": (jobs.gdp_wage_correlation, economy.GDP_WAGE_CORRELATION_SQL),
    "gdp_wage_elasticity": (jobs.gdp_wage_elasticity, economy.GDP_WAGE_ELASTICITY_SQL),
    "wage_by_branch_quarter": (jobs.wage_by_branch_quarter, payroll.WAGE_BY_BRANCH_QUARTER_SQL),
    "headcount_by_branch_year": (jobs.headcount_by_branch_year, payroll.HEADCOUNT_BY_BRANCH_YEAR_SQL),
    "payroll_bill_by_branch_year": (jobs.payroll_bill_by_branch_year, payroll.PAYROLL_BILL_BY_BRANCH_YEAR_SQL),
    "branch_code_coverage": (jobs.branch_code_coverage, payroll.BRANCH_CODE_COVERAGE_SQL),
    "payroll_duplicate_report": (jobs.payroll_duplicate_report, payroll.PAYROLL_DUPLICATE_REPORT_SQL),
    "wage_by_branch_year_current": (jobs.wage_by_branch_year_current, payroll.WAGE_BY_BRANCH_YEAR_CURRENT_SQL),
    "wage_basis_gap": (jobs.wage_basis_gap, sensitivity.WAGE_BASIS_GAP_SQL),
    "wage_revision_impact": (jobs.wage_revision_impact, sensitivity.WAGE_REVISION_IMPACT_SQL),
    "matched_outlet_price_change": (jobs.matched_outlet_price_change, sensitivity.MATCHED_OUTLET_PRICE_CHANGE_SQL),
    "national_figures_reconciliation": (jobs.national_figures_reconciliation, sensitivity.NATIONAL_FIGURES_RECONCILIATION_SQL),
    "price_region_convergence": (jobs.price_region_convergence, sensitivity.PRICE_REGION_CONVERGENCE_SQL),
    "forecast_backtest": (jobs.forecast_backtest, sensitivity.FORECAST_BACKTEST_SQL),
    "food_inflation_by_year": (jobs.food_inflation_by_year, affordability.FOOD_INFLATION_BY_YEAR_SQL),
    "wage_known_at_price": (jobs.wage_known_at_price, hindsight.WAGE_KNOWN_AT_PRICE_SQL),
    "research_summary": (jobs.research_summary, summary.RESEARCH_SUMMARY_SQL),
    "current_mart_build": (jobs.current_mart_build, publish.CURRENT_MART_SQL),
    "mart_branch_lookup": (jobs.mart_branch_lookup, marts.PRIMARY_MART_SQL_FOR_BRANCH.format(branch=jobs.LOOKUP_BRANCH)),
    "validation_summary": (jobs.validation_summary, ingest.VALIDATION_SUMMARY_SQL),
}

FOLDERS = ("sf0.001", "sf0.01", "odd")
ONLY: dict[str, tuple[str, ...]] = {}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    if name in ONLY and folder not in ONLY[name]:
        pytest.skip("checked on the other folders")
    source_dir = f"{data_root()}/{folder}"
    job, sql = CASES[name]
    got = spark_rows(job(spark, source_dir), float_digits=11)
    want = duck_rows(duck(source_dir), sql, float_digits=11)
    assert same_rows(got, want, rel=1e-9), f"{name} on {folder}: {sum(got.values())} vs {sum(want.values())} rows\n{diff(got, want)}"
