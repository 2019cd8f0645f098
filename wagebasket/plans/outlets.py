"""Food price change with dear and cheap outlets evened out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.operators.joins import measured


def _shared(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """What the outlets of one task say about pairs of cells: all rows of an outlet are in the same task.

    An outlet with n_c rows and the sum s_c of logarithms in cell c, and n rows in all, adds n_c * n_d / n to the weight
    between cells c and d, and s_c less its share n_c / n of the outlet's sum to the right side of c.
    """
    links, right = np.zeros((cells, cells)), np.zeros(cells)
    table = pa.Table.from_batches(list(batches), schema=pa.schema([("outlet_id", pa.int64()), ("cell", pa.int32()), ("n", pa.int64()), ("s", pa.float64())]))
    outlet, cell, n, s = (c.to_numpy() for c in table.columns)
    order = np.argsort(outlet, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(outlet[order])) + 1):
        c, share = cell[rows], n[rows] / max(n[rows].sum(), 1)
        links[np.ix_(c, c)] += np.outer(n[rows], share)
        right[c] += s[rows] - share * s[rows].sum() if len(rows) else 0
    a, b = np.nonzero(links)
    yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(links[a, b]), pa.array(np.where(a == b, right[a], 0.0))],
                                     ["a", "b", "weight", "side"])


def _solve(cells: int, pairs: list, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The level of every cell, and the group of cells it is connected with; levels compare within a group only."""
    links, right = np.zeros((cells, cells)), np.zeros(cells)
    for a, b, weight, side in pairs:
        links[a, b] = weight
        right[a] += side
    group = np.full(cells, -1)
    for start in range(cells):
        todo = [start] if group[start] < 0 else []
        while todo:
            cell = todo.pop()
            if group[cell] < 0:
                group[cell] = start
                todo.extend(np.flatnonzero((links[cell] > 0) & (group < 0)))
    level = np.zeros(cells)
    for start in np.unique(group):
        own = np.flatnonzero(group == start)
        matrix = np.diag(rows[own].astype(float)) - links[np.ix_(own, own)]
        matrix[0], right[own[0]] = 0, 0  # the first cell is the zero point
        matrix[0, 0] = 1
        level[own] = np.linalg.solve(matrix, right[own])
    return level, group


def price_index_outlet_adjusted(observations: DataFrame, categories: DataFrame) -> DataFrame:
    """Yearly price ratio per food, fitted so that each outlet has a level of its own; ``observations`` has no copies.

    The logarithm of a price is the outlet's level plus the level of its food and year (a cell), by least squares over
    all positive prices. Outlets are as many as the data bring, cells only as many as foods times years. So each outlet's
    level is eliminated where its rows are, and what remains is a system of equations between cells, summed over all
    tasks. Years whose cells no chain of outlets connects have no ratio.
    """
    foods = categories.select(F.col("code").alias("category_code"), F.col("name").alias("food"))
    rows = observations.where("value > 0").join(foods, "category_code").withColumn("year", F.year("date_from"))
    cells = rows.groupBy("outlet_id", "food", "year").agg(F.count("*").alias("n"), F.sum(F.ln(F.col("value").cast("double"))).alias("s"))
    cells = measured(cells)
    names = sorted(cells.groupBy("food", "year").agg(F.sum("n")).collect(), key=lambda r: (r[0] or "", r[1]))
    spark = observations.sparkSession
    out = "food string, year int, n_rows long, price_ratio double"
    if not names:
        return spark.createDataFrame([], out)
    numbers = spark.createDataFrame([(r[0], r[1], i) for i, r in enumerate(names)], "food string, year int, cell int")
    numbered = cells.join(F.broadcast(numbers), cells["food"].eqNullSafe(numbers["food"]) & (cells["year"] == numbers["year"]))
    count = len(names)
    pairs = (numbered.select("outlet_id", "cell", "n", "s").repartition("outlet_id")
             .mapInArrow(lambda batches: _shared(batches, count), "a int, b int, weight double, side double")
             .groupBy("a", "b").agg(F.sum("weight"), F.sum("side")).collect())
    level, group = _solve(count, pairs, np.array([r[2] for r in names]))
    place = {(r[0], r[1]): i for i, r in enumerate(names)}
    found = [(food, year, n, float(np.exp(level[i] - level[j]))) for (food, year, n), i in zip(names, range(count))
             if (j := place.get((food, year - 1))) is not None and group[i] == group[j]]
    return spark.createDataFrame(found, out)
