"""Bounded samples that do not depend on how a table is partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.staging import stage


def lowest_hashes(rows: DataFrame, columns: Sequence[str], most: int, by: Sequence[str] = ()) -> DataFrame:
    """The rows with the ``most`` smallest hashes of ``columns`` for each value of ``by``, with the hash as ``hash``.

    Rows that are equal in these columns share a hash and all come back. Only hashes are shuffled and ranked, so
    long texts stay where they are until the sample is known.
    """
    hashed = rows.withColumn("hash", F.xxhash64(*columns))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("hash"))
    lowest = hashed.select(*by, "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
    return hashed.join(stage(lowest, "lowest-hashes"), [*by, "hash"], "left_semi")
