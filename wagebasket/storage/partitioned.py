"""Tables whose partitions are replaced one by one, with an atomic switch for readers.

Layout under ``target``:

* ``data/r=<k>/<column>=<value>/``: the rows of one partition as written by
  write number k;
* ``manifest``: a stored table (see ``wagebasket.storage.tables``) with one
  row per partition value naming the write that holds it.

``write_partitions`` writes only the partitions present in its input, under
the next write number, then publishes a new manifest version that points
those partitions to the new folders and keeps every other partition where it
was. Readers follow the latest committed manifest, so they see the table
before or after a write, never a mix. A write stopped before its manifest
committed is repeated under the same number, which Spark overwrites.
Partition values are integers (years, hash buckets); NULL is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagebasket.storage.tables import committed_versions, exists, filesystem, read_table, replace_table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _manifest(target: str) -> str:
    return f"{target.rstrip('/')}/manifest"


class LayoutMismatch(ValueError):
    """A write whose partitioning differs from the one the table was created with."""


def _manifest_rows(spark: SparkSession, target: str) -> list:
    if not exists(spark, _manifest(target)):
        return []
    return read_table(spark, _manifest(target)).collect()


def partitions(spark: SparkSession, target: str) -> list[tuple[int | None, int]]:
    """(partition value, write number) of every partition in the current manifest."""
    return [(r["part"], r["write"]) for r in _manifest_rows(spark, target)]


def read_partitions(spark: SparkSession, target: str, column: str, schema: T.StructType,
                    only: list[int | None] | None = None, manifest: list | None = None) -> DataFrame:
    """The current rows of ``target`` (or of the partitions in ``only``), with ``column`` as INT.

    The manifest holds one row per partition, so its folders are listed on
    the driver and read directly: folders of older writes are never scanned.
    ``schema`` gives the columns (with or without ``column``) and their types.
    ``manifest`` may pass rows already read by the caller.
    """
    root = f"{target.rstrip('/')}/data"
    wanted = None if only is None else set(only)
    rows = _manifest_rows(spark, target) if manifest is None else manifest
    paths = [f"{root}/r={r['write']}/{column}={NULL_PARTITION if r['part'] is None else r['part']}"
             for r in rows if wanted is None or r["part"] in wanted]
    full = T.StructType([f for f in schema if f.name != column] + [T.StructField(column, T.IntegerType())])
    if not paths:
        return spark.createDataFrame([], full)
    data = spark.read.option("basePath", root).parquet(*paths)
    return data.select(*[F.col(f.name).cast(f.dataType) for f in full])


def keys_match(left: DataFrame, right: DataFrame, keys) -> Column:
    """Equality of ``keys`` between two DataFrames, NULL matching NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def touched_values(df: DataFrame, column: str) -> list[int | None]:
    """The partition values present in ``df``; a short list, one entry per partition."""
    return [r[0] for r in df.select(column).distinct().collect()]


def upsert_partitions(target: str, updates: DataFrame, keys, column: str, layout: str = "") -> None:
    """Replace the rows of ``target`` whose keys appear in ``updates``; touch only their partitions.

    ``updates`` carries the partition ``column``, which must be a function of the keys.
    """
    spark = updates.sparkSession
    touched = touched_values(updates, column)
    manifest = _manifest_rows(spark, target)
    current = read_partitions(spark, target, column, updates.schema, only=touched, manifest=manifest)
    rows = current.join(updates, keys_match(current, updates, keys), "left_anti").unionByName(
        updates.select(*current.columns))
    write_partitions(rows, target, column, layout, manifest=manifest)


def write_partitions(df: DataFrame, target: str, column: str, layout: str = "",
                     replace: list[int | None] | None = None, manifest: list | None = None,
                     placed: bool = False) -> list[int | None]:
    """Replace the partitions of ``target`` present in ``df``; return their values.

    Partitions listed in ``replace`` but absent from ``df`` are emptied. ``manifest`` may pass the
    manifest rows the caller read (the write must be based on the same version).
    ``layout`` names how partition values are derived (for example the number
    of hash buckets); it is recorded in the manifest, and a write with another
    layout is refused, since its partitions would not line up with the stored ones.
    ``placed`` says that the rows of a partition already lie in few tasks, so they aren't shuffled for the write.
    """
    spark = df.sparkSession
    current = _manifest_rows(spark, target) if manifest is None else manifest
    stored = {r["layout"] for r in current}
    if stored and stored != {layout}:
        raise LayoutMismatch(f"{target} is partitioned as {sorted(stored)}, not {layout!r}")
    versions = committed_versions(spark, _manifest(target))
    step = (versions[-1] + 1) if versions else 1
    path = f"{target.rstrip('/')}/data/r={step}"
    # Rebalance so each partition value is written by few tasks: adaptive execution keeps a value's rows
    # together, splits values that are too large and packs small ones, which avoids many small files.
    rows = df if placed else df.hint("rebalance", column)
    rows.write.mode("overwrite").partitionBy(column).parquet(path)
    fs, root, _ = filesystem(spark, path)
    written = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            value = name.split("=", 1)[1]
            written.append(None if value == NULL_PARTITION else int(value))
    dropped = set(written) | set(replace or [])
    kept = [(r["part"], r["write"]) for r in current if r["part"] not in dropped]
    rows = kept + [(v, step) for v in written]
    manifest = spark.createDataFrame([(v, w, layout) for v, w in rows], "part int, write int, layout string")
    replace_table(manifest.coalesce(1), _manifest(target))
    return written
