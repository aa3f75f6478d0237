"""A left equi-join that spreads hot keys of the right side over several tasks.

Adaptive execution can split a skewed partition of the left side of a left
outer join, but never the right side.  When one key holds a large share of
the right side (a generic company name, the blank name), every matching row
of it would land in one task.  Here the right side's rows of hot keys are
salted into ``salts`` buckets and the left rows of those keys are copied
once per bucket, so each bucket joins in its own task; other keys join as
usual.  Hot keys are those with more than ``hot_rows`` right rows, so their
number is at most ``right rows / hot_rows``, and that list is broadcast.
The output equals the plain left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salted_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     hot_rows: int = 100_000, salts: int = 32,
                     extra_condition: Column | None = None) -> DataFrame:
    """``left LEFT JOIN right ON left[left_key] = right[right_key] (AND extra_condition)``.

    Columns of both sides must have distinct names.  ``extra_condition`` may
    only refer to left-side columns (it decides whether a left row may match).
    """
    counts = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("_hot_key")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > hot_rows).select("_hot_key", F.lit(True).alias("_is_hot"))
    # at most (right rows / hot_rows) keys, so the list is small by construction
    hot = F.broadcast(hot)

    right_tagged = right.join(hot, F.col(right_key) == F.col("_hot_key"), "left").drop("_hot_key")
    right_salted = right_tagged.withColumn(
        "_salt", F.when(F.col("_is_hot"), F.pmod(F.xxhash64(*right.columns), F.lit(salts))).otherwise(F.lit(0)))

    left_tagged = left.join(hot, F.col(left_key) == F.col("_hot_key"), "left").drop("_hot_key")
    may_match = F.lit(True) if extra_condition is None else F.coalesce(extra_condition, F.lit(False))
    is_hot_left = F.coalesce(F.col("_is_hot"), F.lit(False)) & may_match
    cold_left = left_tagged.where(~is_hot_left).drop("_is_hot")
    hot_left = left_tagged.where(is_hot_left).drop("_is_hot") \
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))

    cold_right = right_salted.where(~F.coalesce(F.col("_is_hot"), F.lit(False))).drop("_is_hot", "_salt")
    hot_right = right_salted.where(F.col("_is_hot")).drop("_is_hot")

    cond = F.col(left_key) == F.col(right_key)
    if extra_condition is not None:
        cond = cond & extra_condition
    cold = cold_left.join(cold_right, cond, "left")
    # a hot key has right rows by definition, so its left rows always match: an inner join suffices
    hot_part = hot_left.join(hot_right, (F.col(left_key) == F.col(right_key))
                             & (hot_left["_salt"] == hot_right["_salt"]), "inner") \
        .drop(hot_left["_salt"]).drop(hot_right["_salt"])
    columns = left.columns + right.columns
    return cold.select(*columns).unionByName(hot_part.select(*columns))
