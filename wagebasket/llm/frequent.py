"""The most frequent rows of a count table, without sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows of ``counts`` with the greatest ``n``, at most ``most`` of them.

    Counts are grouped by size on a logarithmic scale (a few hundred groups at any size of the table), and only
    whole groups are taken. So fewer rows may come back, none if those of the largest counts are already too many.
    """
    size = F.floor(F.log2("n") * 8)
    taken, least = 0, None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        taken += row["count"]
        if taken > most:
            break
        least = row["size"]
    return counts.where(F.lit(False) if least is None else size >= least)
