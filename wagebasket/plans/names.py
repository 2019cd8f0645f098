"""The country meant by a misspelled name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(c: Column | str) -> Column:
    """What two spellings of one country share: letters without case, and no spaces at the ends."""
    return F.lower(F.trim(c))


def _nearest(texts: DataFrame, names: DataFrame, most: int) -> DataFrame:
    """Pairs (_text, _name) of keys at most ``most`` edits apart, with their distance. Both tables are distinct.

    A name is cut into ``most`` + 1 pieces. So many edits can't touch all of them, so one piece stands unchanged in the
    text, at most ``most`` places from its own. Only texts and names that share such a piece are compared.
    """
    pieces = most + 1
    begin = lambda length, i: F.floor(length * i / pieces).cast("int")  # the same cuts for all names of a length
    cut = names.select("_name", F.char_length("_name").alias("_length"), F.explode(F.expr(f"sequence(0, {most})")).alias("_i"))
    start = begin(F.col("_length"), F.col("_i"))
    cut = cut.select("_name", "_length", "_i", F.substring("_name", start + 1, begin(F.col("_length"), F.col("_i") + 1) - start).alias("_piece"))
    own = F.char_length("_text")
    looked = (texts.select("_text", F.explode(F.sequence(F.greatest(own - most, F.lit(0)), own + most)).alias("_length"))
              .select("*", F.explode(F.expr(f"sequence(0, {most})")).alias("_i"))
              .select("*", F.explode(F.expr(f"sequence(-{most}, {most})")).alias("_shift")))
    start = begin(F.col("_length"), F.col("_i"))
    place = start + F.col("_shift")
    size = begin(F.col("_length"), F.col("_i") + 1) - start
    looked = looked.where((place >= 0) & (place + size <= own)).select(
        "_text", "_length", "_i", F.substring("_text", place + 1, size).alias("_piece")).distinct()
    pairs = looked.join(cut, ["_length", "_i", "_piece"]).select("_text", "_name").distinct()
    return pairs.withColumn("distance", F.levenshtein("_text", "_name")).where(F.col("distance") <= most)


def country_name_repair(economies: DataFrame, spending: DataFrame, countries: DataFrame, max_distance: int = 2) -> DataFrame:
    """Country texts of both tables that equal no known name, with their rows and the one name nearest to each.

    Case and spaces at either end don't count as differences. Without a name within ``max_distance`` single-character
    edits, or with several equally near, there is no suggestion. Rows are counted first, so that only distinct texts
    are compared.
    """
    counts = (economies.select("country").unionAll(spending.select("country")).where("country is not null")
              .groupBy("country").agg(F.count("*").alias("n_rows")))
    exact = countries.select(F.lower("country").alias("_exact")).distinct()
    unknown = counts.join(exact, F.lower("country") == F.col("_exact"), "left_anti")
    names = countries.where("country is not null").groupBy(_key("country").alias("_name")).agg(F.min("country").alias("suggestion"))
    pairs = _nearest(unknown.select(_key("country").alias("_text")).distinct(), names.select("_name"), max_distance)
    nearest = pairs.groupBy("_text").agg(F.min("distance").alias("distance"), F.sort_array(F.collect_list(F.struct("distance", "_name"))).alias("_all"))
    alone = (F.size("_all") == 1) | (F.col("_all")[0]["distance"] < F.try_element_at("_all", F.lit(2))["distance"])
    found = nearest.where(alone).select("_text", "distance", F.col("_all")[0]["_name"].alias("_name")).join(names, "_name")
    return (unknown.withColumn("_text", _key("country")).join(found, "_text", "left")
            .select("country", "n_rows", "suggestion", F.col("distance").cast("int").alias("distance")))
