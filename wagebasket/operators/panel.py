"""Calendar-aware pairing of panel rows.

A panel holds one row per entity and year. Pairing a row with the same entity
``k`` years earlier must follow the calendar: a missing year is never bridged
and a NULL key or year never pairs. A range frame over the year does exactly
that, where ``lag`` would bridge gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior(df: DataFrame, keys: Sequence[str], year: str, cols: Sequence[str], offset: int = 1,
          prefix: str = "prev_") -> DataFrame:
    """Attach the values of ``cols`` from the row ``offset`` years earlier.

    ``df`` must be unique on ``keys`` and ``year``. Rows without such a row
    are dropped; the earlier row's values may themselves be NULL. Adds
    ``{prefix}{year}`` and ``{prefix}{c}`` for each column. The window
    partitions by the keys, so the work spreads over entities; it is meant
    for panels (one row per entity and year, a size set by code lists and the
    calendar), not for raw rows, where one entity could hold a large share.
    """
    keys = list(keys)
    present = df
    for k in keys + [year]:
        present = present.filter(F.col(k).isNotNull())
    frame = Window.partitionBy(*keys).orderBy(F.col(year)).rangeBetween(-offset, -offset)
    earlier = F.first(F.struct(F.col(year).alias("y"), *[F.col(c).alias(c) for c in cols])).over(frame)
    paired = present.withColumn("_earlier", earlier).filter(F.col("_earlier").isNotNull())
    out = paired.withColumn(f"{prefix}{year}", F.col("_earlier.y"))
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_earlier.{c}"))
    return out.drop("_earlier")
