"""Work on repeated rows without moving the others.

Most keys of a sales table occur once.  The keys are counted first, in a
shuffle of the keys alone, and only rows whose key occurs again are moved to
meet one another.  The repeated keys are stored and counted before the rows are
read: few are sent to every task, while many are met by shuffling all rows.
The planner can't foresee how few there are, and would shuffle every large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

SENT_IDS = 2_000_000  # so many ids, about 200 MB, are sent to every task at most
_KEY = "__repeat_key"


def stored_keys(keys: DataFrame) -> DataFrame:
    """Distinct ``keys``, stored for a join with a large table, which stays where it is if they are few.

    Else the table is shuffled to them, without a sort.
    """
    checkpoint_dir(keys.sparkSession)
    found = keys.checkpoint()
    return F.broadcast(found) if found.count() <= SENT_IDS else found.hint("shuffle_hash")


def repeated_keys(keys: DataFrame) -> DataFrame:
    """The values that occur more than once in ``keys`` (one column), stored. Null equals null."""
    return stored_keys(keys.toDF("__again").groupBy("__again").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
                       .select("__again"))


def split_at(df: DataFrame, key: Column, again: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is not among the :func:`repeated_keys` ``again``, and all others."""
    keyed = df.withColumn(_KEY, key)
    same = F.col(_KEY).eqNullSafe(F.col("__again"))
    return tuple(keyed.join(again, same, how).drop(_KEY) for how in ("left_anti", "left_semi"))


def split_repeated(df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` occurs once, and all others. Null equals null."""
    return split_at(df, key, repeated_keys(df.select(key)))


def without_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not among ``ids`` (one column). Null equals null.

    Only the ids found in ``df`` are searched for.  If they are few, the rows
    stay where they are; else they are shuffled to the ids, without a sort.
    """
    wanted = ids.toDF("__id").distinct()
    same = F.col("__id").eqNullSafe(F.col(column))
    found = stored_keys(wanted.join(df.select(column), same, "left_semi"))
    return df.join(found, same, "left_anti")


def drop_repeated_rows(df: DataFrame, *spread: str | Column) -> DataFrame:
    """Keep one of the rows that are equal in every column.

    Equal rows have equal hashes, so only rows that share a hash are compared,
    after they were spread by ``spread``.
    """
    once, again = split_repeated(df, F.xxhash64(*df.columns))
    return once.unionByName((again.repartition(*spread) if spread else again).dropDuplicates())
