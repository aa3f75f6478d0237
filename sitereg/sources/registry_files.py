"""Read register extract files: tab-separated text with a header line.

Fields may be quoted with double quotes (inner quotes doubled) and may span
lines, so files are read with ``multiLine`` and every field stays text:
leading zeros, padding, tabs and newlines survive byte for byte, and an
empty field reads as null.  ``line_no`` is a row's position among the data
rows of its file, from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.operators.numbering import number_rows

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


# The register's own headers, in lower case and with underscores, whose columns have other names in the jobs.
RENAMED_HEADERS = {
    "type": "company_type",
    "class": "company_class",
    "date_of_registration": "registered_on",
    "previous_state_of_registration": "previous_state",
    "modified_since_last_report": "modified_flag",
    "current_name_indicator": "current_name_ind",
}


def read_registry_tsv(spark: SparkSession, path: str, file_column: str = "source_file") -> DataFrame:
    """Rows of every extract file under ``path``, all fields text, with their file and line number.

    ``file_column`` comes from the folder layout when the files are stored
    under ``<file_column>=<name>`` folders, and from the file name otherwise.
    A multi-line file is read by one task, in order; rows of one file stay
    contiguous, so a row's position is its offset from the file's first row.
    """
    df = spark.read.options(**TSV_OPTIONS).option("inferSchema", "false").csv(path)
    tagged = df.withColumn("_file", F.input_file_name()).withColumn("_pos", F.monotonically_increasing_id())
    if file_column not in df.columns:
        tagged = tagged.withColumn(file_column, F.substring_index("_file", "/", -1))
    firsts = tagged.groupBy("_file").agg(F.min("_pos").alias("_first"))
    data_cols = [c for c in df.columns if c != file_column]
    return (tagged.join(F.broadcast(firsts), "_file")
            .select(F.col(file_column).cast("string").alias(file_column),
                    (F.col("_pos") - F.col("_first") + 1).alias("line_no"), *data_cols))


def register_rows(scanned: DataFrame) -> DataFrame:
    """Rows of ``read_registry_tsv`` as the register jobs take them: their column names, and ``src_row`` over all files."""
    plain = {c: c.strip().lower().replace(" ", "_") for c in scanned.columns}
    renamed = scanned.withColumnsRenamed({c: RENAMED_HEADERS.get(name, name) for c, name in plain.items()})
    return number_rows(renamed, ["source_file", "line_no"], "src_row").drop("line_no")


def infer_registry_schema(spark: SparkSession, path: str) -> DataFrame:
    """The column types Spark infers for extract files: (column_name, data_type)."""
    inferred = spark.read.options(**TSV_OPTIONS).option("inferSchema", "true").csv(path)
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in inferred.schema.fields],
                                 "column_name string, data_type string")
