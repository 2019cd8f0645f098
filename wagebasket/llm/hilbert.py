"""Shards along a Hilbert curve: rows that are close in several columns share a file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wagebasket.llm.staging import stage

_ROW_BITS = 33  # monotonically_increasing_id() has the partition above these bits and the row below


def _text_cuts(df: DataFrame, names: Sequence[str], cells: int) -> dict[str, list[str]]:
    """For each text column, the values that end its cells of about equal row counts, at most ``cells`` - 1.

    Different values are counted first, so a frequent one is a single row here. Only the rows and counts of each
    partition are summed up in one place.
    """
    if not names:
        return {}
    values = df.select(F.explode(F.array(*(F.struct(F.lit(d).alias("name"), F.col(d).cast("string").alias("value")) for d in names))))
    counts = values.select("col.*").where("value is not null").groupBy("name", "value").agg(F.count("*").alias("n"))
    counts = stage(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    parts = counts.groupBy("name", "part").agg(F.sum("n").alias("all"))
    by_name = Window.partitionBy("name")
    parts = parts.select("name", "part", (F.sum("all").over(by_name.orderBy("part")) - F.col("all")).alias("before"),
                         F.sum("all").over(by_name).alias("all"))
    within = F.sum("n").over(Window.partitionBy("name", "part").orderBy("value"))
    ends = (counts.withColumn("upto", within).join(parts, ["name", "part"]).withColumn("upto", F.col("upto") + F.col("before"))
            .where(f"least(upto * {cells} div all, {cells - 1}) > (upto - n) * {cells} div all"))
    found: dict[str, list[str]] = {d: [] for d in names}
    for row in ends.select("name", "value").collect():
        found[row.name].append(row.value)
    return found


def with_hilbert_index(df: DataFrame, dimensions: Sequence[str], bits: int = 4) -> DataFrame:
    """Add ``hilbert``, the place of each row's cell on the curve over ``dimensions``.

    Each dimension is cut into 2^bits cells of about equal row counts, numbers at their approximate quantiles and
    other columns by their text. A null falls into the first cell. The curve's steps are bit operations on columns.
    """
    n, cells = len(dimensions), 2**bits
    shares = [k / cells for k in range(1, cells)]
    numbers = [d for d in dimensions if isinstance(df.schema[d].dataType, NumericType)]
    cuts = _text_cuts(df, [d for d in dimensions if d not in numbers], cells)
    if numbers:
        found = df.agg(*(F.percentile_approx(F.col(d).cast("double"), shares, 10_000) for d in numbers)).first()
        cuts |= {d: sorted(set(c or [])) for d, c in zip(numbers, found)}
    value = lambda d: F.col(d).cast("double" if d in numbers else "string")
    axes = [sum((F.coalesce(value(d) > F.lit(c), F.lit(False)).cast("int") for c in cuts[d]), F.lit(0)) for d in dimensions]
    x = [f"_axis{i}" for i in range(n)]
    df = df.withColumns(dict(zip(x, axes)))
    for bit in reversed(range(1, bits)):  # undo the turns and flips that lead into each smaller cube
        low = F.lit((1 << bit) - 1)
        for i in range(n):
            first, own = F.col(x[0]), F.col(x[i])
            high = own.bitwiseAND(F.lit(1 << bit)) != 0
            swap = first.bitwiseXOR(own).bitwiseAND(low)
            new = {x[0]: F.when(high, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))}
            if i:
                new[x[i]] = F.when(high, own).otherwise(own.bitwiseXOR(swap))
            df = df.withColumns(new)
    for i in range(1, n):  # Gray code
        df = df.withColumn(x[i], F.col(x[i]).bitwiseXOR(F.col(x[i - 1])))
    turn = F.lit(0)
    for bit in range(1, bits):
        turn = turn.bitwiseXOR(F.when(F.col(x[-1]).bitwiseAND(F.lit(1 << bit)) != 0, (1 << bit) - 1).otherwise(0))
    df = df.withColumn("_turn", turn)
    index = F.lit(0)
    for bit in reversed(range(bits)):
        for name in x:
            place = F.shiftright(F.col(name).bitwiseXOR(F.col("_turn")), bit).bitwiseAND(F.lit(1))
            index = index * 2 + place
    return df.withColumn("hilbert", index.cast("long")).drop(*x, "_turn")


def cut_runs(df: DataFrame, order: Sequence[str], shards: int) -> DataFrame:
    """Sort by ``order`` and cut the rows into ``shards`` runs whose lengths differ by one at most.

    Adds shard (0 to shards - 1) and slot (the row's place in its shard, from 0). The ordered rows are
    written once, so ties keep the place they got even if an executor is lost. Only the number of rows of
    each partition is summed up in one place.
    """
    placed = stage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_row", F.monotonically_increasing_id()), "curve-order")
    placed = placed.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    parts = parts.select("_part", F.sum("_n").over(Window.orderBy("_part")).alias("_upto"), "_n",
                         F.sum("_n").over(Window.partitionBy()).alias("_all"))
    rank = F.col("_upto") - F.col("_n") + F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (placed.join(F.broadcast(parts), "_part").withColumn("_rank", rank)
            .withColumn("shard", F.expr(f"int(_rank * {shards} div _all)"))
            .withColumn("slot", F.col("_rank") - F.expr(f"(shard * _all + {shards - 1}) div {shards}"))
            .drop("_part", "_row", "_upto", "_n", "_all", "_rank"))


def shard_documents(docs: DataFrame, shards: int, dimensions: Sequence[str] = ("lang", "source", "size"),
                    bits: int = 4) -> DataFrame:
    """The shard of every document, by the Hilbert curve over ``dimensions``.

    Returns doc_id, the dimensions, size (bytes of the text plus 16), text_crc32, hilbert, shard and slot.
    Null texts count as empty and null dimensions as smallest. Within a cell, equal texts lie together.
    Repeated rows get slots of their own; an empty table gives an empty one. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    kept = list(dict.fromkeys(["doc_id", *(d for d in dimensions if d != "size")]))
    narrow = docs.select(*kept, (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return cut_runs(with_hilbert_index(narrow, dimensions, bits), ["hilbert", "text_crc32", "doc_id"], shards)


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents (unique doc_id) as one folder ``shard=n`` for each shard of ``placed``, in slot order."""
    (docs.join(placed.select("doc_id", "shard", "slot"), "doc_id").repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path))
