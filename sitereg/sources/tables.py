"""Read Parquet tables by name and attach each archive to its crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def with_crawl(df: DataFrame, crawl_runs: DataFrame, archive_col: str = "archive",
               out_col: str = "crawl") -> DataFrame:
    """Add the crawl_id whose archive_prefix starts the archive path (null if none).

    The crawl list holds one row per crawl run, a dimension that stays tiny
    however large the archives grow, so it is broadcast and matched with a
    prefix test.  Crawl prefixes are disjoint folders.
    """
    runs = crawl_runs.select(F.col("crawl_id").alias("_crawl_id"),
                             F.col("archive_prefix").alias("_prefix"))
    base = df.drop(out_col) if out_col in df.columns else df
    joined = base.join(F.broadcast(runs), F.col(archive_col).startswith(F.col("_prefix")), "left")
    return joined.withColumnRenamed("_crawl_id", out_col).drop("_prefix")
