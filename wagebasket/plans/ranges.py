"""How far the answers on GDP, wages and prices depend on which employers and outlets happened to report.

A draw counts every record as often as a Poisson number with mean 1 says, as if the records had been collected anew. The
number comes from a hash of the record's id, so the same rows give the same draws in any order and partitioning, and all
draws take one pass over the rows. Draw 0 counts every record once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.plans import economy, marts

_BLOCK = 128  # rows whose counts are drawn at once: they fit into a core's cache
_ROWS = 1 << 19  # rows that a task sorts by group at once


def _poisson_steps() -> list[np.uint16]:
    """The least 16-bit uniform numbers that stand for the Poisson numbers (with mean 1) 1, 2, ..."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    numbers = np.searchsorted(upto, (np.arange(1 << 16) + 0.5) / (1 << 16))
    return [np.uint16(np.searchsorted(numbers, k)) for k in range(1, numbers[-1] + 1)]


_STEPS = _poisson_steps()


def _drawn(ids: np.ndarray, draws: int, table: int) -> np.ndarray:
    """How often each id of a ``table`` counts in each of ``draws``; one row per id."""
    words = (np.arange((draws + 3) // 4, dtype=np.uint64) + np.uint64(table << 32)) * np.uint64(0x9E3779B97F4A7C15)
    x = ids.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0xD1342543DE82EF95) + words
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x ^= x >> np.uint64(shift)
        if factor > 1:
            x *= np.uint64(factor)
    uniform = x.view(np.uint16)
    times = np.zeros(uniform.shape, dtype=np.uint8)
    for step in _STEPS:
        times += (uniform >= step).view(np.uint8)
    return times[:, :draws]


def counted_times(ids: np.ndarray, draws: int, table: int = 0) -> np.ndarray:
    """How often each id of a ``table`` counts in draw 0 (always once) and in ``draws`` more; one row per id."""
    return np.concatenate((np.ones((len(ids), 1), dtype=np.int64), _drawn(ids, draws, table)), axis=1)


def _weighted(ids: np.ndarray, cents: np.ndarray, known: np.ndarray, draws: int, table: int) -> np.ndarray:
    """Sum of values, number of known values and number of rows in every draw, for the rows of one group.

    Products of matrices are fast for floating point only, so values are cut into two halves of 32 bits: sums over a
    block of either half are whole numbers that floating point holds exactly.
    """
    sums = np.zeros((3, draws + 1), dtype=np.int64)
    sums[:, 0] = cents.sum(), known.sum(), len(ids)
    for k in range(0, len(ids), _BLOCK):
        value = cents[k:k + _BLOCK]
        weights = np.stack((value & 0xFFFFFFFF, value >> 32, known[k:k + _BLOCK], np.ones(len(value)))).astype(np.float64)
        low, high, *counts = (weights @ _drawn(ids[k:k + _BLOCK], draws, table).astype(np.float64)).astype(np.int64)
        sums[:, 1:] += np.stack((low + (high << 32), *counts))
    return sums


def drawn_means(rows: DataFrame, keys: list[str], places: int, draws: int, table: int = 0) -> pa.Table:
    """The mean of each group in every draw, as whole numbers of the last of ``places`` decimals.

    ``rows`` has id, value (with two decimals) and ``keys``, few groups whatever the number of rows. Returns keys, means and present: whether any row of the group
    counts in the draw. Different ``table`` numbers draw independently. A missing value counts as zero unless all are missing; such means are the least 64-bit number.
    Every task sums up its own rows first, so that a group of any size travels as one row per task.
    """
    kinds = {k: rows.schema[k].dataType.simpleString() for k in keys}
    names = [*keys, "total", "known", "n"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, np.ndarray] = {}

        def take(rows: pa.Table) -> None:
            """Sort the rows by group and add each group's sums."""
            code, lists = np.zeros(len(rows), dtype=np.int64), []
            for key in keys:
                found = rows[key].combine_chunks().dictionary_encode("encode")
                lists.append(found.dictionary.to_pylist())
                code = code * len(lists[-1]) + found.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            code = code[order]
            ids, cents = (rows[c].fill_null(0).to_numpy()[order] for c in ("id", "cents"))
            known = rows["cents"].is_valid().to_numpy()[order]
            first = np.flatnonzero(np.append(True, np.diff(code) != 0))
            for start, end in zip(first, [*first[1:], len(code)]):
                name, rest = [], int(code[start])
                for values in reversed(lists):
                    rest, place = divmod(rest, len(values))
                    name.append(values[place])
                sums = _weighted(ids[start:end], cents[start:end], known[start:end], draws, table)
                name = tuple(reversed(name))
                groups[name] = groups[name] + sums if name in groups else sums

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= _ROWS:
                take(pa.Table.from_batches(waiting))
                waiting = []
        if waiting:
            take(pa.Table.from_batches(waiting))
        if groups:
            columns = [pa.array(c, type=schema.field(name).type) for name, c in zip(keys, zip(*groups))]
            lists = [pa.array([s[i] for s in groups.values()], pa.list_(pa.int64())) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, *lists], names)

    def merge(table: pa.Table) -> pa.Table:
        total, known, n = (np.stack([x.values.to_numpy() for x in table[c]]).sum(axis=0) for c in ("total", "known", "n"))
        mean = np.where(known > 0, rounded(total * 10**places, np.maximum(n, 1) * 100), MISSING)
        return pa.table([*[table[k].slice(0, 1) for k in keys], pa.array([mean], pa.list_(pa.int64())), pa.array([n > 0], pa.list_(pa.bool_()))],
                        [*keys, "means", "present"])

    listed = ", ".join(f"{k} {kind}" for k, kind in kinds.items())
    rows = rows.select(*keys, "id", (F.col("value") * 100).cast("long").alias("cents"))
    schema = pa.schema([(k, {"string": pa.string(), "int": pa.int32()}[kind]) for k, kind in kinds.items()])
    sums = rows.mapInArrow(add_up, f"{listed}, total array<long>, known array<long>, n array<long>")
    return sums.groupBy(*keys).applyInArrow(merge, f"{listed}, means array<long>, present array<boolean>").toArrow()


def _groups(means: pa.Table, *keys: str) -> Iterator[tuple]:
    """The keys of each group, with its means, where it is present, and where its mean is known."""
    for *names, values, present in zip(*[means[c].to_pylist() for c in keys], means["means"], means["present"]):
        values, present = values.values.to_numpy(), present.values.to_numpy(zero_copy_only=False)
        yield *names, values, present, present & (values != MISSING)


MISSING = np.iinfo(np.int64).min


def rounded(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    """``top / bottom`` to whole numbers, half away from zero; ``bottom`` isn't 0."""
    return np.sign(top) * np.sign(bottom) * ((2 * np.abs(top) + np.abs(bottom)) // (2 * np.abs(bottom)))


def _change(now: np.ndarray, before: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Percentage change in hundredths, MISSING where it isn't known."""
    known = known & (before != 0)
    return np.where(known, rounded((now - before) * 10_000, np.where(known, before, 1)), MISSING)


def _mean_gap(changes: list[np.ndarray], growths: list[int], draws: int) -> np.ndarray:
    """The mean of known changes less GDP growth, per draw, in hundredths."""
    total, n = np.zeros(draws + 1, dtype=np.int64), np.zeros(draws + 1, dtype=np.int64)
    for change, growth in zip(changes, growths):
        known = change != MISSING
        total += np.where(known, change - growth, 0)
        n += known
    return np.where(n > 0, rounded(total, np.maximum(n, 1)), MISSING)


def gdp_answers_range(payroll: DataFrame, branches: DataFrame, food_prices: DataFrame, categories: DataFrame, regions: DataFrame,
                      growth: DataFrame, draws: int = 1000, country: str = economy.HOME_COUNTRY, min_growth: float = economy.MIN_GROWTH) -> DataFrame:
    """The four mean differences between GDP growth in boom years and wage or price growth, each with a 90 % range.

    Only years in or next to a boom are read. Means per branch, or food and region, come from Spark as one row per group;
    the rest is arithmetic on a few thousand of them.
    """
    booms = [(r.cur_year, r.gdp, int(r.gdp_growth * 100)) for r in marts.booms(growth, country, min_growth).collect()]
    years = sorted({y + d for y, _, _ in booms for d in (-1, 0, 1)})
    paid = marts.branch_rows(payroll, branches).where(F.col("payroll_year").isin(years)).withColumnRenamed("payroll_year", "year")
    priced = marts.priced_rows(food_prices, categories, regions).where(F.col("year").isin(years))
    nothing = np.zeros(draws + 1, dtype=np.int64)
    wage_sum, wage_n, paid_in = ({y: nothing.copy() for y in years} for _ in range(3))
    for year, means, present, known in _groups(drawn_means(paid, ["branch", "year"], 0, draws), "year"):
        wage_sum[year] += np.where(known, means, 0)
        wage_n[year] += known
        paid_in[year] += present
    price: dict[tuple, np.ndarray] = {}
    found = drawn_means(priced.where("food is not null"), ["food", "region", "year"], 2, draws, table=1)
    for food, year, means, present, known in _groups(found, "food", "year"):
        sums = price.setdefault((food, year), np.zeros((3, draws + 1), dtype=np.int64))
        sums += np.stack((np.where(known, means, 0), present, known))

    def wage_change(year: int) -> np.ndarray:
        n, before = wage_n[year], wage_n.get(year - 1, nothing)
        return _change(wage_sum[year] * before, wage_sum.get(year - 1, nothing) * n, (n > 0) & (before > 0))

    def price_change(food: str, year: int) -> np.ndarray:
        now, before = price[food, year], price[food, year - 1]
        level = [rounded(s[0], np.maximum(s[1], 1)) for s in (now, before)]
        return _change(*level, (now[2] > 0) & (before[2] > 0) & (paid_in[year] > 0) & (paid_in[year - 1] > 0))

    values = {}
    for name, later in (("same", 0), ("next", 1)):
        values[f"gdp_wage_{name}_year"] = _mean_gap([wage_change(y + later) for y, _, _ in booms], [g for _, _, g in booms], draws)
        pairs = [(food, y + later, g) for y, g in sorted({(y, g) for y, _, g in booms}) for food, year in price if year == y + later and (food, year - 1) in price]
        values[f"gdp_price_{name}_year"] = _mean_gap([price_change(f, y) for f, y, _ in pairs], [g for _, _, g in pairs], draws)
    rows = []
    for measure, found in values.items():
        drawn = np.sort(found[1:][found[1:] != MISSING]) / 100
        known = found[0] != MISSING and len(drawn) > 0
        low, high = (float(drawn[int(q * (len(drawn) - 1))]) if known else None for q in (0.05, 0.95))
        rows.append((measure, None if found[0] == MISSING else int(found[0]), low, high))
    spark = payroll.sparkSession
    return spark.createDataFrame(rows, "measure string, hundredths long, low double, high double").select(
        "measure", (F.col("hundredths").cast("decimal(20, 0)") / 100).cast("decimal(18, 2)").alias("value"), "low", "high")
