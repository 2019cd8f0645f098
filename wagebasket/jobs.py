"""Runnable jobs: each takes a session and the folder holding the source tables.

A job reads the tables it needs under their declared schemas and returns the
lazy result of one analysis with its default parameters. Callers that want
other parameters call the functions in ``wagebasket.plans`` directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wagebasket.operators.joins import measured
from wagebasket.plans import (affordability, clusters, economy, hindsight, marts, merge, names, outlets, payroll, phases, prices, publish,
                              quantiles, ranges, sensitivity, summary, wages)
from wagebasket.sources import ingest
from wagebasket.sources.tables import Sources, table_path
from wagebasket.sources.schemas import FOOD_PRICES
from wagebasket.storage.tables import exists, read_table, replace_table


class Panels:
    """The panels of one source folder, built once per job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.src = Sources(spark, source_dir)
        self._w = None
        self._regional = None
        self._p = None
        self._growth = None

    @property
    def wages(self) -> DataFrame:
        if self._w is None:
            self._w = marts.wage_by_branch_year(self.src.payroll, self.src.industry_branches)
        return self._w

    @property
    def regional_prices(self) -> DataFrame:
        if self._regional is None:
            s = self.src
            self._regional = marts.price_by_region_year(s.food_prices, s.food_categories, s.price_regions)
        return self._regional

    @property
    def prices(self) -> DataFrame:
        if self._p is None:
            self._p = marts.price_by_year(self.regional_prices)
        return self._p

    def written(self, wages: bool = True, prices: bool = True) -> Panels:
        """These panels, stored first: for analyses that read one several times, so raw rows are read once."""
        if wages:
            self._w = measured(self.wages)
        if prices:
            self._p = measured(self.prices)
        return self

    @property
    def prices_with_wages(self) -> DataFrame:
        return marts.prices_in_wage_years(self.prices, self.wages)

    @property
    def eligible(self) -> DataFrame:
        return marts.eligible_economies(self.src.economies, self.src.countries)

    @property
    def growth(self) -> DataFrame:
        if self._growth is None:
            self._growth = marts.gdp_growth_mart(self.eligible)
        return self._growth

    @property
    def conformed_economies(self) -> DataFrame:
        return economy.economies_dedup(self.src.economies, self.src.countries)

    @property
    def all_growth(self) -> DataFrame:
        return economy.gdp_growth_all_countries(self.conformed_economies, self.src.countries)

    def item_year(self) -> DataFrame:
        df = affordability.wage_price_by_item_year(self.wages, self.prices)
        df.createOrReplaceTempView("wage_price_by_item_year")
        return df

    def declines(self) -> DataFrame:
        df = wages.wage_declines(self.wages)
        df.createOrReplaceTempView("wage_declines")
        return df


# Panels and marts

def wage_by_branch_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wage panel W: mean gross wage per branch name and year, in whole units."""
    return Panels(spark, source_dir).wages


def price_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean food price per food, region and calendar year, to two places."""
    return Panels(spark, source_dir).regional_prices


def price_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price panel P: per food and year, the unweighted mean of the rounded regional means."""
    return Panels(spark, source_dir).prices


def primary_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary mart rows (each wage beside every national price of its year), not stored."""
    p = Panels(spark, source_dir)
    return marts.wage_price_mart(p.wages, p.prices)


def eligible_economies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-years with known GDP in 2000-2021 of countries that govern themselves."""
    return Panels(spark, source_dir).eligible


def secondary_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secondary mart rows (year-on-year GDP growth of European countries), not stored."""
    return Panels(spark, source_dir).growth


# Question 1: wages by branch

def wage_growth_national_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """National mean wage per year and its growth to the next listed year (rounded means)."""
    return wages.wage_growth_national_lead(Panels(spark, source_dir).wages)


def wage_growth_national_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """National wage growth over branches present in both years (unrounded means)."""
    return wages.wage_growth_national_matched(Panels(spark, source_dir).wages)


def wage_growth_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total wage growth per branch over 21 years, largest first."""
    return wages.wage_growth_span(Panels(spark, source_dir).wages)


def wage_yoy_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year wage change per branch, labelled Increase, No change or Decrease."""
    return wages.wage_yoy_trend(Panels(spark, source_dir).wages)


def wage_declines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch-years whose wage fell; also registered as the temporary view wage_declines."""
    return Panels(spark, source_dir).declines()


def wage_declines_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """All wage declines, steepest first."""
    return wages.wage_declines_ranked(Panels(spark, source_dir).declines())


def wage_declines_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of branches whose wage fell, per year."""
    return wages.wage_declines_per_year(Panels(spark, source_dir).declines())


def wage_declines_per_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of declines per branch, most frequent first."""
    return wages.wage_declines_per_branch(Panels(spark, source_dir).declines())


def wage_decline_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive decline years per branch, longest first."""
    return wages.wage_decline_streaks(Panels(spark, source_dir).declines())


def wage_growth_cagr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compound yearly wage growth per branch over 21 years."""
    return wages.wage_growth_cagr(Panels(spark, source_dir).wages)


def wage_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each branch by wage within its year, and its change from the year before."""
    return wages.wage_rank_by_year(Panels(spark, source_dir).wages)


def wage_dispersion_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of branch wages within each year: extremes, their ratio, coefficient of variation."""
    return wages.wage_dispersion_by_year(Panels(spark, source_dir).wages)


def wage_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares wage trend per branch and its value for the year after its last."""
    return wages.wage_trend_forecast(Panels(spark, source_dir).wages)


# Question 2 and 4: affordability and prices against wages

def purchasing_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole units of milk and bread the national mean wage buys in 2006 and 2018."""
    p = Panels(spark, source_dir)
    return affordability.purchasing_power(p.wages, p.prices)


def purchasing_power_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct unit counts of the purchasing-power answer, as one column."""
    p = Panels(spark, source_dir)
    return affordability.purchasing_power_values(affordability.purchasing_power(p.wages, p.prices))


def wage_price_by_item_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded national wage beside each food's price per year; also the view wage_price_by_item_year."""
    return Panels(spark, source_dir).item_year()


def price_wage_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food-years whose price growth beat national wage growth by more than 10 points."""
    return affordability.price_wage_gap(Panels(spark, source_dir).item_year())


def price_wage_gap_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch, food and year triples whose price growth beat the branch's wage growth by 10 points."""
    p = Panels(spark, source_dir)
    return affordability.price_wage_gap_by_branch(p.wages, p.prices)


def affordability_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of every food each branch's mean wage buys, per year."""
    p = Panels(spark, source_dir)
    return affordability.affordability_panel(p.wages, p.prices)


def affordability_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units the national wage bought of each food in its first and last comparable year."""
    p = Panels(spark, source_dir)
    return affordability.affordability_change(p.wages, p.prices)


def food_basket_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly cost of one unit of every food priced in all comparable years."""
    p = Panels(spark, source_dir).written()
    return affordability.food_basket_cost(p.wages, p.prices)


def basket_affordability_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many such baskets each branch's mean wage buys per year."""
    p = Panels(spark, source_dir).written()
    return affordability.basket_affordability_by_branch(p.wages, affordability.food_basket_cost(p.wages, p.prices))


def real_wage_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """National mean wage in food baskets per year, indexed to 100 in the first comparable year."""
    p = Panels(spark, source_dir).written()
    return affordability.real_wage_index(p.wages, affordability.food_basket_cost(p.wages, p.prices))


def branch_purchasing_power_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branch and food, units bought in the first and last comparable year, and the change."""
    p = Panels(spark, source_dir)
    return affordability.branch_purchasing_power_change(p.wages, p.prices)


# Question 3: prices

def price_lowest_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single smallest one-year price change of any food between wage years."""
    return prices.price_lowest_yoy(Panels(spark, source_dir).prices_with_wages)


def price_growth_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total price change of each food over 12 years, slowest first."""
    return prices.price_growth_span(Panels(spark, source_dir).prices_with_wages)


def price_yoy_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year change of each food's mean price within each region."""
    return prices.price_yoy_by_region(Panels(spark, source_dir).regional_prices)


def price_growth_span_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total price change of each food in each region over 12 years."""
    return prices.price_growth_span_by_region(Panels(spark, source_dir).regional_prices)


def regional_price_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cheapest and dearest region of each food and year, and the spread."""
    return prices.regional_price_dispersion(Panels(spark, source_dir).regional_prices)


def price_weekly_national(spark: SparkSession, source_dir: str) -> DataFrame:
    """National mean price of each food per observed week."""
    s = Sources(spark, source_dir)
    return prices.price_weekly_national(s.food_prices, s.food_categories)


def price_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical ratio of a month's mean price to its year's mean, per food."""
    s = Sources(spark, source_dir)
    return prices.price_seasonality(s.food_prices, s.food_categories)


def price_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficient of variation of observed prices per food, region and year."""
    s = Sources(spark, source_dir)
    return prices.price_volatility(s.food_prices, s.food_categories, s.price_regions)


def chained_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain-linked price index per food, restarting after each missing year."""
    return prices.chained_price_index(Panels(spark, source_dir).prices)


def price_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares price trend per food and its value for the year after its last."""
    return prices.price_trend_forecast(Panels(spark, source_dir).prices)


def price_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations more than three times above or below their cell's median."""
    s = Sources(spark, source_dir)
    return prices.price_anomalies(s.food_prices, s.food_categories, s.price_regions)


def price_outlier_trim_iterative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per cell after repeatedly dropping values beyond three standard deviations."""
    s = Sources(spark, source_dir)
    return prices.price_outlier_trim_iterative(s.food_prices, s.food_categories, s.price_regions)


def price_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of prices per food and year."""
    s = Sources(spark, source_dir)
    return prices.price_quantiles_approx(s.food_prices, s.food_categories)


def outlet_count_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct outlets per region and year."""
    s = Sources(spark, source_dir)
    return prices.outlet_count_approx(s.food_prices, s.price_regions)


def late_price_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations loaded more than 14 days after their week ended, per food and year."""
    s = Sources(spark, source_dir)
    return prices.late_price_rows(s.food_prices, s.food_categories)


# Question 5 and country panels

def boom_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years in which the home country's GDP grew more than 5 %."""
    return economy.boom_years(Panels(spark, source_dir).growth)


def gdp_wage_same_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """National wage growth in each GDP boom year against the boom's growth."""
    p = Panels(spark, source_dir).written(prices=False)
    return economy.gdp_wage_same_year(p.wages, p.growth)


def gdp_wage_next_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """National wage growth in the year after each GDP boom."""
    p = Panels(spark, source_dir).written(prices=False)
    return economy.gdp_wage_next_year(p.wages, p.growth)


def gdp_price_same_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each food's price growth in each GDP boom year."""
    p = Panels(spark, source_dir)
    return economy.gdp_price_same_year(p.prices_with_wages, p.growth)


def gdp_price_next_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each food's price growth in the year after each GDP boom."""
    p = Panels(spark, source_dir)
    return economy.gdp_price_next_year(p.prices_with_wages, p.growth)


def economies_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly country figures conformed: one row per country and year, conflicts flagged."""
    return Panels(spark, source_dir).conformed_economies


def gdp_growth_all_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year GDP growth of every eligible country, from conformed figures."""
    return Panels(spark, source_dir).all_growth


def gdp_growth_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean GDP growth per continent and year, with country and boom counts."""
    return economy.gdp_growth_by_continent(Panels(spark, source_dir).all_growth)


def gdp_per_capita_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """GDP per inhabitant per country and year, and its growth."""
    p = Panels(spark, source_dir)
    return economy.gdp_per_capita_panel(p.conformed_economies, p.src.countries)


def gini_change_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in the Gini index between each country's first and last year with a figure."""
    p = Panels(spark, source_dir)
    return economy.gini_change_by_country(p.conformed_economies, p.src.countries)


def country_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Economies names without an exact country match, and their match ignoring case."""
    s = Sources(spark, source_dir)
    return economy.country_match_report(s.economies, s.countries)


def gdp_wage_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of home-country GDP growth with national wage growth, same and next year."""
    p = Panels(spark, source_dir).written(prices=False)
    return economy.gdp_wage_correlation(p.wages, p.all_growth)


def gdp_wage_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of national wage growth on GDP growth, same and next year."""
    p = Panels(spark, source_dir).written(prices=False)
    return economy.gdp_wage_elasticity(p.wages, p.all_growth)


def gdp_price_lag_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food, correlation of GDP growth with price growth, same and next year."""
    p = Panels(spark, source_dir).written(wages=False)
    return economy.gdp_price_lag_correlation(p.prices, p.all_growth)


# Payroll detail and data quality

def wage_by_branch_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean wage per branch, year, quarter and calculation basis."""
    s = Sources(spark, source_dir)
    return payroll.wage_by_branch_quarter(s.payroll, s.industry_branches)


def headcount_by_branch_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean reported headcount per branch and year."""
    s = Sources(spark, source_dir)
    return payroll.headcount_by_branch_year(s.payroll, s.industry_branches)


def payroll_bill_by_branch_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated yearly wage bill per branch."""
    p = Panels(spark, source_dir)
    head = payroll.headcount_by_branch_year(p.src.payroll, p.src.industry_branches)
    return payroll.payroll_bill_by_branch_year(p.wages, head)


def wage_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of reported wages per branch and year."""
    s = Sources(spark, source_dir)
    return payroll.wage_quantiles_approx(s.payroll, s.industry_branches)


def reporter_count_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct reporting employers per branch and year."""
    s = Sources(spark, source_dir)
    return payroll.reporter_count_approx(s.payroll, s.industry_branches)


def branch_code_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll branch codes without a branch name, with their row counts."""
    s = Sources(spark, source_dir)
    return payroll.branch_code_coverage(s.payroll, s.industry_branches)


def payroll_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: rows, exact re-deliveries, superseded revisions and current records."""
    return payroll.payroll_duplicate_report(Sources(spark, source_dir).payroll)


def wage_by_branch_year_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wage panel from the latest published version of each payroll record."""
    s = Sources(spark, source_dir)
    used = s.payroll.select("id", "published_at", "value", "value_type_code", "industry_branch_code", "payroll_year")
    return marts.wage_by_branch_year(payroll.latest_versions(used), s.industry_branches)


# How far figures depend on what they are built from

def wage_basis_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean wage per head and per full-time job by branch and year, and the gap between them."""
    s = Sources(spark, source_dir)
    return sensitivity.wage_basis_gap(s.payroll, s.industry_branches)


def wage_revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far later revisions moved each branch's yearly mean wage from its first published figures."""
    s = Sources(spark, source_dir)
    return sensitivity.wage_revision_impact(s.payroll, s.industry_branches)


def matched_outlet_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly price change per food at outlets observed in both years."""
    s = Sources(spark, source_dir)
    return sensitivity.matched_outlet_price_change(s.food_prices, s.food_categories)


def national_figures_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wages and prices reported for the whole country beside the national means of the panels."""
    p = Panels(spark, source_dir)
    return sensitivity.national_figures_reconciliation(p.src.payroll, p.src.food_prices, p.src.food_categories, p.wages, p.prices)


def price_region_convergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relative spread of each food's regional prices per year, and whether it narrows."""
    return sensitivity.price_region_convergence(Panels(spark, source_dir).regional_prices)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors the linear wage and price forecasts would have made in past years, beside repeating the last value."""
    p = Panels(spark, source_dir)
    return sensitivity.forecast_backtest(p.wages, p.prices)


def food_inflation_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food inflation over all foods against national wage growth, per year."""
    return affordability.food_inflation_by_year(Panels(spark, source_dir).item_year())


def wage_known_at_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each price with the newest national wage figure that was public at the time."""
    s = Sources(spark, source_dir)
    return hindsight.wage_known_at_price(s.payroll, s.food_prices)


def country_name_repair(spark: SparkSession, source_dir: str, *, max_distance: int = 2) -> DataFrame:
    """Misspelled country names with their rows and the country meant."""
    s = Sources(spark, source_dir)
    return names.country_name_repair(s.economies, s.household_spending, s.countries, max_distance)


def price_index_outlet_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly price change per food with each outlet's own price level taken out."""
    s = Sources(spark, source_dir)
    return outlets.price_index_outlet_adjusted(merge.latest_observations(s.food_prices), s.food_categories)


def gdp_answers_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wage and price growth against GDP booms, with a 90 % range for each answer."""
    p = Panels(spark, source_dir)
    return ranges.gdp_answers_range(p.src.payroll, p.src.industry_branches, p.src.food_prices, p.src.food_categories, p.src.price_regions, p.growth)


def wage_growth_phases(spark: SparkSession, source_dir: str, *, phases_wanted: int = 3) -> DataFrame:
    """Each branch's years split into phases of like wage growth."""
    return phases.wage_growth_phases(wages.wage_yoy_trend(Panels(spark, source_dir).wages), phases_wanted)


def price_quantiles_rolling(spark: SparkSession, source_dir: str, *, months: int = 12) -> DataFrame:
    """Low, middle and high price of each food over the past ``months`` months, from stored monthly summaries."""
    s, target = Sources(spark, source_dir), publish.default_target(spark, source_dir, "price_summaries")
    quantiles.store_summaries(s.food_prices, target)
    return quantiles.price_quantiles_rolling(spark, target, s.food_categories, months)


# Stored marts, answers and lookups

def primary_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the primary mart (staged, clustered by branch); return its stored rows."""
    target = publish.default_target(spark, source_dir, "marts/primary_build")
    return publish.build_primary_mart(Sources(spark, source_dir), target)


def secondary_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the secondary mart; return its stored rows."""
    target = publish.default_target(spark, source_dir, "marts/secondary_build")
    return publish.build_secondary_mart(Sources(spark, source_dir), target)


def marts_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store both marts; one row per table with its row count."""
    target = publish.default_target(spark, source_dir, "marts/published")
    return publish.publish_marts(Sources(spark, source_dir), target)


def research_answers_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer the five questions, storing sixteen answers and two views; one row per output."""
    target = publish.default_target(spark, source_dir, "research")
    return publish.answer_research_questions(Sources(spark, source_dir), target)


def branch_name_length_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch names too long for a 70-character column."""
    return publish.branch_name_length_check(Sources(spark, source_dir).industry_branches)


# The branch looked up by default: the one whose name is too long for a
# 70-character column, which shows that stored names are never cut.
LOOKUP_BRANCH = "Kancelářská podpora pro firmy, úřady, spolky, družstva a všechny ostatní druhy organizací"


def _stored_primary(spark: SparkSession, source_dir: str) -> str:
    """Where ``primary_mart_build`` keeps its mart, built first only if there is none."""
    target = publish.default_target(spark, source_dir, "marts/primary_build")
    if not exists(spark, f"{target}/primary"):
        publish.build_primary_mart(Sources(spark, source_dir), target)
    return target


def mart_branch_lookup(spark: SparkSession, source_dir: str, *, branch: str = LOOKUP_BRANCH) -> DataFrame:
    """Stored primary-mart rows of one branch, as of the last ``primary_mart_build``."""
    return publish.lookup_branch(spark, _stored_primary(spark, source_dir), branch)


def research_summary(spark: SparkSession, source_dir: str, *, country: str = economy.HOME_COUNTRY,
                     min_growth: float = economy.MIN_GROWTH, items: Sequence[str] = affordability.PURCHASING_POWER_ITEMS,
                     years: Sequence[int] = affordability.PURCHASING_POWER_YEARS) -> DataFrame:
    """The five questions answered in one short stored table, from the marts of the last builds.

    Also stores the views wage_declines and wage_price_by_item_year; ``stored_views`` names them in later sessions.
    """
    primary = read_table(spark, f"{_stored_primary(spark, source_dir)}/primary")
    secondary = f"{publish.default_target(spark, source_dir, 'marts/secondary_build')}/secondary"
    growth = read_table(spark, secondary) if exists(spark, secondary) else secondary_mart_build(spark, source_dir)
    w, p = (measured(panel) for panel in summary.panels_of(primary))
    target = publish.default_target(spark, source_dir, "summary")
    replace_table(wages.wage_declines(w), f"{target}/wage_declines")
    replace_table(affordability.wage_price_by_item_year(w, p), f"{target}/wage_price_by_item_year")
    declines, item_year = stored_views(spark, source_dir)
    found = summary.research_summary(w, p, growth, declines, item_year, items, years, country, min_growth)
    replace_table(found, f"{target}/answers")
    return read_table(spark, f"{target}/answers")


def stored_views(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """Name the views stored by ``research_summary`` in this session, and return their rows."""
    target = publish.default_target(spark, source_dir, "summary")
    found = []
    for name in ("wage_declines", "wage_price_by_item_year"):
        found.append(read_table(spark, f"{target}/{name}"))
        found[-1].createOrReplaceTempView(name)
    return found


def current_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary mart of current, valid figures: quarantine bad rows, merge revisions and copies, then build.

    Every step can be repeated after a stop: loaded files are skipped, and merging the same rows changes nothing.
    """
    target = publish.default_target(spark, source_dir, "marts/current")
    s = Sources(spark, source_dir)
    ingest.ingest_payroll(spark, ingest.files_under(spark, table_path(source_dir, "payroll")), s.payroll_codes, f"{target}/loaded_payroll")
    ingest.ingest_prices(spark, ingest.files_under(spark, table_path(source_dir, "food_prices")), s.food_categories, f"{target}/loaded_prices")
    paid = merge.merge_payroll_revisions(f"{target}/payroll", ingest.clean_rows(spark, f"{target}/loaded_payroll"))
    priced = merge.merge_price_observations(f"{target}/prices", ingest.clean_rows(spark, f"{target}/loaded_prices", FOOD_PRICES))
    mart = marts.wage_price_mart(marts.wage_by_branch_year(paid, s.industry_branches),
                                 marts.price_panel(priced, s.food_categories, s.price_regions))
    replace_table(mart, f"{target}/primary", cluster_by="branch")
    return read_table(spark, f"{target}/primary")


# Ingest, validation and merges

def payroll_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payroll file, quarantining invalid rows; return the rejected rows with reasons."""
    s = Sources(spark, source_dir)
    target = publish.default_target(spark, source_dir, "ingest/payroll")
    files = ingest.files_under(spark, table_path(source_dir, "payroll"))
    return ingest.ingest_payroll(spark, files, s.payroll_codes, target)


def prices_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the price file, quarantining invalid rows; return the rejected rows with reasons."""
    s = Sources(spark, source_dir)
    target = publish.default_target(spark, source_dir, "ingest/food_prices")
    files = ingest.files_under(spark, table_path(source_dir, "food_prices"))
    return ingest.ingest_prices(spark, files, s.food_categories, target)


def validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per table and reason, with their share of the input."""
    s = Sources(spark, source_dir)
    return ingest.validation_summary(s.payroll, s.payroll_codes, s.food_prices, s.food_categories)


def payroll_revision_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the payroll rows into the current-state table; return the stored table."""
    target = publish.default_target(spark, source_dir, "payroll_current_by_id_bucket")
    return merge.merge_payroll_revisions(target, Sources(spark, source_dir).payroll)


def prices_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the price rows into the observation history; return the stored table."""
    target = publish.default_target(spark, source_dir, "price_history_by_year")
    return merge.merge_price_observations(target, Sources(spark, source_dir).food_prices)


def economies_dedup_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the conformed economies and the conflicting country-years for review."""
    target = publish.default_target(spark, source_dir, "economies")
    conformed = Panels(spark, source_dir).conformed_economies
    replace_table(conformed, f"{target}/conformed")
    stored = read_table(spark, f"{target}/conformed")
    replace_table(economy.economies_conflicts(stored), f"{target}/conflicts")
    return stored


# Branch wage paths and robust prices

def branch_wage_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of branches whose yearly wage growth paths are alike (k-means)."""
    return clusters.branch_wage_clusters(Panels(spark, source_dir).written(prices=False).wages)
