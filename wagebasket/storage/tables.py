"""Stored tables that readers never see half-written.

A stored table is a folder of versions ``v=<n>``. Writing a new version is an
ordinary Spark Parquet write; Spark's commit protocol creates the version's
``_SUCCESS`` marker only after every data file is in place. Readers take the
highest version that has the marker, so the switch from one version to the
next is atomic for them, and a write stopped part way is simply ignored. A
rerun writes the same next version number again, which Spark overwrites.

Earlier versions stay in place for readers that are still reading them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path object and the JVM view (for listing and renames)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Version numbers of ``target`` whose write has committed, in ascending order."""
    fs, root, jvm = filesystem(spark, target)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def current_path(spark: SparkSession, target: str) -> str | None:
    """Folder of the latest committed version of ``target``, or None."""
    versions = committed_versions(spark, target)
    return f"{target.rstrip('/')}/v={versions[-1]}" if versions else None


def exists(spark: SparkSession, target: str) -> bool:
    """Whether ``target`` has a committed version."""
    return current_path(spark, target) is not None


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a stored table."""
    path = current_path(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, target: str, cluster_by: str | None = None,
                  partition_by: str | None = None) -> str:
    """Store ``df`` as the new current version of ``target``; return its path.

    With ``cluster_by`` the rows are range-partitioned and sorted on that
    column before the write, so each file covers a narrow range of it and a
    lookup by that column skips the other files and row groups by their
    min/max statistics.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, target)
    path = f"{target.rstrip('/')}/v={(versions[-1] + 1) if versions else 1}"
    if cluster_by is not None:
        df = df.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by)
    writer = df.write.mode("overwrite")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (a staging table)."""
    fs, p, _ = filesystem(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def remove_if_empty(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created, if nothing else is left in it."""
    fs, p, _ = filesystem(spark, path)
    if fs.exists(p) and len(fs.listStatus(p)) == 0:
        fs.delete(p, False)


def enforce_max_length(df: DataFrame, column: str, n: int = 70) -> DataFrame:
    """Fail the write when ``column`` holds a value longer than ``n`` characters."""
    c = F.col(column)
    checked = F.when(F.char_length(c) > n,
                     F.raise_error(F.concat(F.lit(f"{column} longer than {n} characters: "), c))).otherwise(c)
    return df.withColumn(column, checked)


def too_long(c: Column | str, n: int) -> Column:
    """True for non-NULL text longer than ``n`` characters (not bytes)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.char_length(c) > n)
