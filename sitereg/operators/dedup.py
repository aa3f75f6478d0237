"""Keep one row per key, deterministically.

The survivor is the row whose ``order_by`` values are smallest.  It is found
with a ``min`` over a struct that leads with the ordering columns, which Spark
aggregates partially before the shuffle: a key holding a third of all rows is
reduced to one row per map task before it moves.  Null keys form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the one with the smallest ``order_by`` (ascending, nulls first)."""
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best.o{i}").alias(c) for i, c in enumerate(order_by) if c not in keys]
    out += [F.col(f"_best.r{i}").alias(c) for i, c in enumerate(rest)]
    return best.select(*out).select(*df.columns)
