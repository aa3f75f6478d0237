"""Register extracts: cleaning, validation, monthly history and upserts.

The register arrives as monthly extract files (``source_file``), each listing
every company registered by then, with former names as extra rows.  ABNs are
kept as raw text throughout: leading zeros and spacing are data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitereg.functions.columns import abn_check, abn_digits, blank_to_null
from sitereg.operators.dedup import first_per_key
from sitereg.plans.sites import load_timestamp
import logging

from sitereg.session import run_dir
from sitereg.sinks.tables import check_no_overlap, materialize, write_table
from sitereg.sources.tables import read_table

log = logging.getLogger(__name__)

# Values written where the register leaves a field empty.
NAME_DEFAULT = ""
STATUS_DEFAULT = "Unknown"
TYPE_DEFAULT = "Unknown"


def newest_extract(extract: DataFrame) -> str | None:
    """The name of the newest extract file; names carry the month, so the last by name is the newest."""
    return extract.agg(F.max("source_file")).first()[0]


def _of_file(extract: DataFrame, source_file: str | None) -> DataFrame:
    """The rows of one extract file, by default the newest."""
    return extract.where(F.col("source_file") == F.lit(source_file or newest_extract(extract)))


def reduce_extract(rows: DataFrame) -> DataFrame:
    """One row per raw ABN (all null ABNs together), the one with the smallest src_row.

    Empty strings count as null.  Columns: abn, src_row, source_file,
    company_name, status, company_type, and postcode if the rows have it.
    """
    picked = rows.select(
        blank_to_null("abn").alias("abn"), "src_row", "source_file",
        blank_to_null("company_name").alias("company_name"),
        blank_to_null("status").alias("status"),
        blank_to_null("company_type").alias("company_type"),
        *[blank_to_null(c).alias(c) for c in rows.columns if c == "postcode"],
    )
    return first_per_key(picked, ["abn"], ["src_row"])


def fill_defaults(reduced: DataFrame) -> DataFrame:
    return reduced.select(
        "abn", "src_row", "source_file",
        F.coalesce("company_name", F.lit(NAME_DEFAULT)).alias("company_name"),
        F.coalesce("status", F.lit(STATUS_DEFAULT)).alias("business_status"),
        F.coalesce("company_type", F.lit(TYPE_DEFAULT)).alias("entity_type"),
        *[c for c in reduced.columns if c == "postcode"],
    )


def clean_rows(rows: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The clean registry of one extract's rows; the postcode is null where they have none."""
    return fill_defaults(reduce_extract(rows)).select(
        "abn", "company_name", "business_status", "entity_type",
        (F.col("postcode") if "postcode" in rows.columns else F.lit(None).cast("string")).alias("postcode"),
        load_timestamp(as_of).alias("updated_at"),
    )


def clean_bulk_records(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The clean registry of the register's bulk files, as ``read_register_zips`` gives them, in the order of their places."""
    return clean_rows(records.where(F.col("error").isNull()).withColumn("src_row", F.struct("archive", "member", "position"))
                      .withColumnRenamed("archive", "source_file"), as_of)


def clean_registry(extract: DataFrame, source_file: str | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """The clean registry: one row per ABN of one extract (default: the newest), defaults filled, null postcode, load stamp."""
    return clean_rows(_of_file(extract, source_file), as_of)


def validate_abns(extract: DataFrame) -> DataFrame:
    """Every register row with its ABN's digits and check result."""
    return extract.select("src_row", "source_file", "abn",
                          abn_digits("abn").alias("abn_digits"), abn_check("abn").alias("check"))


def duplicate_raw_abns(extract: DataFrame) -> DataFrame:
    """ABNs on two or more rows of one extract, before cleaning (null and '' as one null value)."""
    return (extract.select("source_file", blank_to_null("abn").alias("abn"), "company_name")
            .groupBy("source_file", "abn")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct("company_name")
                  + F.max(F.col("company_name").isNull().cast("int"))).alias("n_names"))
            .where(F.col("n_rows") >= 2)
            .select("source_file", "abn", "n_rows", F.col("n_names").cast("bigint")))


def company_name_collisions(clean: DataFrame) -> DataFrame:
    """Names held by two or more distinct ABNs in the clean registry."""
    return (clean.where(F.col("abn").isNotNull())
            .groupBy("company_name")
            .agg(F.count_distinct("abn").alias("n_abns"))
            .where(F.col("n_abns") >= 2))


def _norm_code(c: str) -> F.Column:
    value = F.upper(F.trim(F.col(c)))
    return F.when(F.col(c).isNull() | (value == ""), F.lit("UNKNOWN")).otherwise(value)


def status_summary(extract: DataFrame) -> DataFrame:
    """Rows and distinct ABNs per extract, status and company type."""
    return (extract.select("source_file", _norm_code("status").alias("status"),
                           _norm_code("company_type").alias("company_type"),
                           blank_to_null("abn").alias("abn"))
            .groupBy("source_file", "status", "company_type")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("abn").alias("n_abns")))


def change_capture(extract: DataFrame, old_file: str, new_file: str) -> DataFrame:
    """ABNs added, removed or changed (name or status) between two extracts."""
    def side(name: str, tag: str) -> DataFrame:
        reduced = reduce_extract(extract.where(F.col("source_file") == F.lit(name)))
        return reduced.where(F.col("abn").isNotNull()).select(
            "abn", F.col("company_name").alias(f"{tag}_name"), F.col("status").alias(f"{tag}_status"))

    in_old = F.col("old_present")
    in_new = F.col("new_present")
    both = (side(old_file, "old").withColumn("old_present", F.lit(True))
            .join(side(new_file, "new").withColumn("new_present", F.lit(True)), "abn", "full_outer"))
    change = (F.when(in_old.isNull(), F.lit("added"))
              .when(in_new.isNull(), F.lit("removed"))
              .when(~F.col("old_name").eqNullSafe(F.col("new_name"))
                    | ~F.col("old_status").eqNullSafe(F.col("new_status")), F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("abn", "change", "old_name", "new_name", "old_status", "new_status"))


def former_names(extract: DataFrame, source_file: str | None = None) -> DataFrame:
    """Per ABN of one extract (default: the newest): its current name and the sorted list of its former names."""
    rows = _of_file(extract, source_file).where(blank_to_null("abn").isNotNull())
    is_current = F.col("current_name_ind") == F.lit("Y")
    is_former = F.col("current_name_ind").isNull() | (F.col("current_name_ind") == F.lit(""))
    grouped = rows.groupBy("abn").agg(
        F.min(F.when(is_current, F.struct("src_row", "company_name"))).alias("_cur"),
        F.collect_set(F.when(is_former, F.col("company_name"))).alias("_former"),
    )
    current = F.col("_cur.company_name")
    formers = F.array_sort(F.filter("_former", lambda n: current.isNull() | (n != current)))
    return grouped.select("abn", current.alias("current_name"), formers.alias("former_names"))


def monthly_upsert(extract: DataFrame) -> DataFrame:
    """Apply every extract in file-name order: each ABN keeps the values of the newest file holding it.

    Equivalent to a sequence of upserts into an empty table, computed in one
    pass: reduce each file per ABN, then keep each ABN's row of the greatest
    file name.  Applying a file twice cannot change the result.
    """
    per_file = first_per_key(
        extract.select(blank_to_null("abn").alias("abn"), "src_row", "source_file",
                       blank_to_null("company_name").alias("company_name"),
                       blank_to_null("status").alias("status"),
                       blank_to_null("company_type").alias("company_type")),
        ["source_file", "abn"], ["src_row"])
    newest = (per_file.groupBy("abn")
              .agg(F.max(F.struct("source_file", "company_name", "status", "company_type")).alias("_n")))
    return newest.select(
        "abn",
        F.coalesce("_n.company_name", F.lit(NAME_DEFAULT)).alias("company_name"),
        F.coalesce("_n.status", F.lit(STATUS_DEFAULT)).alias("business_status"),
        F.coalesce("_n.company_type", F.lit(TYPE_DEFAULT)).alias("entity_type"),
        F.col("_n.source_file").alias("source_file"),
    )


UPSERT_COLUMNS = ("abn", "company_name", "business_status", "entity_type", "source_file")


def upsert_extract(table: DataFrame | None, file_rows: DataFrame) -> DataFrame:
    """Apply one extract file to the registry table: its rows replace stored rows of the same ABN.

    The file is reduced as the clean registry reduces it (one row per raw
    ABN, null ABNs together, smallest src_row, defaults filled); stored rows
    whose ABN (null-safe) the file holds are replaced, the others are kept,
    new ABNs are inserted.  Applying the same file again changes nothing.
    """
    incoming = fill_defaults(reduce_extract(file_rows)).select(*UPSERT_COLUMNS)
    if table is None:
        return incoming
    keys = incoming.select(F.col("abn").alias("_abn"))
    kept = table.join(keys, table["abn"].eqNullSafe(keys["_abn"]), "left_anti")
    return kept.select(*UPSERT_COLUMNS).unionByName(incoming)


def apply_extracts(spark: SparkSession, extract: DataFrame, table_dir: str) -> DataFrame:
    """Upsert every extract file, in file-name order, into the Parquet table ``table_dir``.

    The file list is one name per monthly extract, read once; each upsert
    is checkpointed before it replaces the table it was computed from.
    """
    files = [r["source_file"] for r in extract.select("source_file").distinct().orderBy("source_file").collect()]
    table = None
    for name in files:
        updated = upsert_extract(table, extract.where(F.col("source_file") == F.lit(name))).checkpoint(eager=True)
        updated.write.mode("overwrite").parquet(table_dir)
        table = spark.read.parquet(table_dir)
    if table is None:
        return spark.createDataFrame([], "abn string, company_name string, business_status string, "
                                         "entity_type string, source_file string")
    return table


def name_history(extract: DataFrame) -> DataFrame:
    """Validity intervals of each ABN's (name, status) across the monthly extracts."""
    rows = extract.where(blank_to_null("abn").isNotNull())
    files = (extract.select("source_file").distinct()
             .withColumn("month", F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1),
                                                     F.lit("-01"))))
             .withColumn("file_no", F.dense_rank().over(Window.orderBy("month"))))
    # the file list is one row per monthly extract (twelve a year), so its
    # window runs in one task and it is broadcast to the rows
    files = files.withColumn("newest_no", F.max("file_no").over(Window.partitionBy()))
    is_current = F.when(F.col("current_name_ind") == F.lit("Y"), F.lit(0)).otherwise(F.lit(1))
    current = (rows.groupBy("source_file", "abn")
               .agg(F.min(F.struct(is_current.alias("k"), "src_row", "company_name", "status")).alias("_c"))
               .select("source_file", "abn", F.col("_c.company_name").alias("company_name"),
                       F.col("_c.status").alias("status"))
               .join(F.broadcast(files), "source_file"))
    by_abn = Window.partitionBy("abn").orderBy("file_no")
    prev_same = (F.lag("file_no").over(by_abn) == F.col("file_no") - 1) & \
        F.lag("company_name").over(by_abn).eqNullSafe(F.col("company_name")) & \
        F.lag("status").over(by_abn).eqNullSafe(F.col("status"))
    marked = current.withColumn("_new", F.when(prev_same, F.lit(0)).otherwise(F.lit(1)))
    versioned = marked.withColumn("_version", F.sum("_new").over(
        by_abn.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = (versioned.groupBy("abn", "_version")
                .agg(F.min(F.struct("file_no", "month", "company_name", "status")).alias("_first"),
                     F.max("file_no").alias("_last_no"), F.max("month").alias("_last_month"),
                     F.max("newest_no").alias("newest_no")))
    by_version = Window.partitionBy("abn").orderBy("_version")
    out = (versions
           .withColumn("valid_from", F.col("_first.month"))
           .withColumn("_next_from", F.lead("valid_from").over(by_version))
           .withColumn("valid_to", F.when(F.col("_next_from").isNotNull(), F.col("_next_from"))
                       .when(F.col("_last_no") == F.col("newest_no"), F.lit(None).cast("date"))
                       .otherwise(F.add_months(F.col("_last_month"), 1))))
    return out.select("abn", F.col("_first.company_name").alias("company_name"),
                      F.col("_first.status").alias("status"), "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


# ---------------------------------------------------------------- jobs


def _extract(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "registry_extract")


def clean_registry_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return clean_registry(_extract(spark, base))


def clean_registry_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per ABN of the newest extract, defaults filled, null postcode, one load stamp.

    Logs the input schema and five rows, writes the clean registry to a new
    folder (refusing one that holds the input) as the catalog table
    ``abr_data``, which replaces the old one, logs the row count read back,
    and returns the rows as written.
    """
    source = f"{base.rstrip('/')}/registry_extract.parquet"
    extract = _extract(spark, base)
    log.info("register extract schema: %s", extract.schema.simpleString())
    log.info("first rows: %s", [r.asDict() for r in extract.orderBy("src_row").limit(5).collect()])
    target = f"{run_dir(spark, 'clean-registry')}/abr_data"
    check_no_overlap(target, [source])
    written = materialize(clean_registry(extract), "abr_data", target)
    log.info("clean registry: %d rows written to %s", written, target)
    return spark.read.parquet(target)


def abn_validation_job(spark: SparkSession, base: str) -> DataFrame:
    """Every register row's ABN check; rows failing it are also written to a quarantine table."""
    checked = validate_abns(_extract(spark, base))
    write_table(checked.where(F.col("check") != "ok"), run_dir(spark, "abn-validation"), "abn_quarantine")
    return checked


def duplicate_raw_abns_job(spark: SparkSession, base: str) -> DataFrame:
    """ABNs on more than one row of an extract, before cleaning."""
    return duplicate_raw_abns(_extract(spark, base))


def company_name_collisions_job(spark: SparkSession, base: str) -> DataFrame:
    """Names held by two or more ABNs in the clean registry."""
    return company_name_collisions(clean_registry_from_tables(spark, base))


def registry_status_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Register rows and distinct ABNs per extract, status and company type."""
    return status_summary(_extract(spark, base))


def registry_change_capture_job(spark: SparkSession, base: str) -> DataFrame:
    """Companies added, removed or changed between the February and March extracts."""
    return change_capture(_extract(spark, base), "companies-2026-02.tsv", "companies-2026-03.tsv")


def former_names_job(spark: SparkSession, base: str) -> DataFrame:
    """Each company's current and former names from the newest extract."""
    return former_names(_extract(spark, base))


def registry_monthly_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """The registry after upserting every monthly extract in order into a table, in place."""
    return apply_extracts(spark, _extract(spark, base), f"{run_dir(spark, 'registry-upsert')}/registry")


def registry_name_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of each company's name and status across the extracts."""
    return name_history(_extract(spark, base))


def registry_preview_job(spark: SparkSession, base: str) -> DataFrame:
    """Five clean rows in full, ordered by abn (nulls last) so the sample repeats."""
    return clean_registry_from_tables(spark, base).orderBy(F.col("abn").asc_nulls_last()).limit(5)
