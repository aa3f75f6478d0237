"""Spread rows over the cluster before a Python UDF stage when a scan gives too few tasks.

A small table stored as one Parquet row group is scanned by one task, and a
UDF fused into that scan's stage would then run on one core.  Large inputs
already arrive in many splits, so this adds no shuffle at scale: it only
repartitions when the source scan's split count is below the cluster's
default parallelism.  The split count is read from the source's plan (a
plain scan, planned without running anything), never from a plan with
shuffles, which adaptive execution would have to run to count.  Streaming
frames are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``df``, repartitioned over the cluster when ``source`` (default ``df``) has too few splits."""
    if df.isStreaming or (source is not None and source.isStreaming):
        return df
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        planned = (source if source is not None else df).rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the planned layout
        return df
    if planned < target:
        return df.repartition(target)
    return df
