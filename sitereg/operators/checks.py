"""Table constraints restated as data-quality queries.

Each check returns the offending rows rather than rejecting a write, so it
runs the same way on Parquet, catalog or JDBC tables, and ``summarize``
reduces any violation set to the one-row test summary
``(failures, should_warn, should_error)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitereg.functions.columns import text_length


def check_not_null(df: DataFrame, table_name: str, columns: Sequence[str], key: str) -> DataFrame:
    """Rows whose ``columns`` hold null: (table_name, column_name, row_key as text)."""
    parts = [df.where(F.col(c).isNull()).select(
        F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
        F.col(key).cast("string").alias("row_key")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_values(df: DataFrame, columns: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Values of ``columns`` on more than one row, with ``n_rows``; nulls form one group unless skipped."""
    src = df.dropna(subset=list(columns)) if skip_nulls else df
    return (src.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def check_foreign_key(child: DataFrame, child_col, parent: DataFrame, parent_col,
                      rule: str, row_key: str) -> DataFrame:
    """Child rows whose non-null key has no parent: (rule, row_key, value)."""
    child_value = F.col(child_col) if isinstance(child_col, str) else child_col
    parent_value = F.col(parent_col) if isinstance(parent_col, str) else parent_col
    keys = parent.select(parent_value.alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    probe = child.select(F.col(row_key).alias("_row_key"), child_value.alias("_fk"),
                         child_value.cast("string").alias("_value")).where(F.col("_fk").isNotNull())
    return probe.join(keys, "_fk", "left_anti").select(
        F.lit(rule).alias("rule"), F.col("_row_key").cast("bigint").alias("row_key"),
        F.col("_value").alias("value"))


def check_max_length(df: DataFrame, table_name: str, limits: Mapping[str, int], row_key) -> DataFrame:
    """Values longer than their limit in characters, trailing spaces allowed."""
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    parts = []
    for column, limit in limits.items():
        length = text_length(column)
        parts.append(df.where(length > limit).select(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
            key.cast("string").alias("row_key"), length.cast("int").alias("length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summarize(violations: DataFrame) -> DataFrame:
    """One row: failures = number of violation rows; both flags set when it is not 0."""
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        "failures", (F.col("failures") != 0).alias("should_warn"), (F.col("failures") != 0).alias("should_error"))
