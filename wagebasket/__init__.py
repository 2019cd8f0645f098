"""Wage, food price and GDP analysis on Spark.

The library turns raw payroll, weekly food price and yearly country tables
into annual panels (a branch wage panel, a regional and a national food price
panel, a GDP growth panel) and answers questions from them: where wages rose
or fell, how much food a wage buys, which prices grew slowest, when prices
outpaced wages, and how strong GDP years line up with wages and prices.

Every analysis is a function from DataFrames to a lazy DataFrame built from
Spark's own expressions, so Catalyst plans it and the work runs on executors.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "storage", "streaming", "jobs"]
