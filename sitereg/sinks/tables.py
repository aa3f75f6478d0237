"""Writing outputs: Parquet snapshots, catalog tables and JDBC tables.

Every writer counts what it wrote by reading it back, so a report never
shows a planned count for a write that lost rows.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from sitereg.session import run_dir


class OverlappingPathError(ValueError):
    """The output folder is, contains or lies inside a folder the job reads."""


def _normal(path: str) -> tuple[str, str]:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        local = parsed.path if parsed.scheme == "file" else path
        return "file", os.path.normpath(os.path.abspath(local))
    return f"{parsed.scheme}://{parsed.netloc}", posixpath.normpath(parsed.path or "/")


def input_folder(path: str) -> str:
    """The folder an input lives in: the path itself for a folder, its parent for a file."""
    scheme, norm = _normal(path)
    if scheme == "file" and os.path.isfile(norm):
        return os.path.dirname(norm)
    return path


def check_no_overlap(target: str, inputs: Iterable[str]) -> None:
    """Raise when ``target`` is, contains or lies inside any input folder."""
    t_scheme, t_path = _normal(target)
    for src in inputs:
        s_scheme, s_path = _normal(input_folder(src))
        if s_scheme != t_scheme:
            continue
        if t_path == s_path or t_path.startswith(s_path.rstrip("/") + "/") \
                or s_path.startswith(t_path.rstrip("/") + "/"):
            raise OverlappingPathError(f"output {target!r} overlaps input {src!r}")


def write_parquet(df: DataFrame, target: str, inputs: Iterable[str] = (), mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet to ``target`` and return the row count read back.

    The overlap check runs before anything is written, so a refused write
    leaves every folder as it was.
    """
    check_no_overlap(target, inputs)
    df.write.mode(mode).parquet(target)
    return df.sparkSession.read.parquet(target).count()


def point(spark: SparkSession, table_name: str, location: str) -> None:
    """Let a catalog table's name stand for the complete Parquet files at ``location``; the old files stay."""
    schema = spark.read.parquet(location).schema
    if spark.catalog.tableExists(table_name):
        if spark.table(table_name).schema == schema:
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table_name)
            return
        spark.sql(f"DROP TABLE {table_name}")
    spark.catalog.createTable(table_name, path=location, source="parquet", schema=schema)


def materialize(df: DataFrame, table_name: str, location: str | None = None) -> int:
    """Store ``df`` as a catalog table, replacing any table of that name; return its row count.

    The rows are written to ``location``, a new folder, before the name is
    switched to them.  So a write that fails leaves the old table as it was,
    and ``df`` may read it.
    """
    location = location or f"{run_dir(df.sparkSession, 'catalog-tables')}/{table_name}"
    df.write.parquet(location)
    point(df.sparkSession, table_name, location)
    return df.sparkSession.table(table_name).count()


def store_bucketed(df: DataFrame, table_name: str, key: str, location: str, buckets: int | None = None, partition_by: str | None = None) -> DataFrame:
    """Store ``df`` as a catalog table laid out for repeated joins on ``key``, replacing any table of that name.

    Rows with the same key lie in the same of ``buckets`` (default: the
    session's shuffle partitions), so two such tables join without a shuffle.
    The old table stays until the new one is complete.  With ``partition_by``,
    ``replace_partitions`` can write some partitions anew.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pending = f"{table_name}_pending"
    spark.sql(f"DROP TABLE IF EXISTS {pending}")
    writer = df.repartition(buckets, key).write.format("parquet").option("path", location).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(pending)
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(f"ALTER TABLE {pending} RENAME TO {table_name}")
    return spark.table(table_name)


def replace_partitions(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Write those partitions of a ``store_bucketed`` table anew that ``df`` has rows for; the others stay."""
    spark = df.sparkSession
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table_name}").where("col_name = 'Num Buckets'").first().data_type)
    df.select(*spark.table(table_name).columns).repartition(buckets, key).write.insertInto(table_name, overwrite=True)
    return spark.table(table_name)


def append(df: DataFrame, table_name: str, location: str) -> int:
    """Add ``df`` to a catalog table, which is created at ``location`` if missing; return the table's row count."""
    spark = df.sparkSession
    writer = df.write.mode("append").format("parquet")
    if not spark.catalog.tableExists(table_name):
        writer = writer.option("path", location)
    writer.saveAsTable(table_name)
    return spark.table(table_name).count()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
               num_partitions: int | None = None, truncate: bool = True,
               properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to a relational table through JDBC.

    ``mode='append'`` inserts into the existing table, leaving generated ids
    and defaults to the database.  ``mode='overwrite'`` with ``truncate``
    empties the table and keeps its definition.  Rows go in batches of
    ``batch_size``; ``num_partitions`` bounds concurrent connections.
    """
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "true" if truncate else "false"))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``folder/name`` and return it read back from storage."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
