"""Number rows 1..n in a global order without gathering them into one partition.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Instead the rows are range-partitioned and sorted on the ordering
columns (Spark samples the keys, so a hot leading key is split on the later
columns), each row gets its position inside its partition, the sorted and
tagged rows are checkpointed so positions never change on recomputation, and
the running totals of the partition sizes -- one small row per partition, a
bound set by the partition count, not the data -- are broadcast back as
offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitereg.session import shared_dir


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` (BIGINT) numbering rows 1..n in ``order_by`` order.

    Ties in ``order_by`` get distinct numbers in no defined order, so give a
    unique ordering when the numbers must repeat across runs.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *cols).sortWithinPartitions(*cols)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_pid", "_pos", "_offset"))
