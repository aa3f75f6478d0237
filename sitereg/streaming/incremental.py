"""Structured Streaming jobs over arriving crawl records, fetch logs and register files.

Each stream is drained with ``trigger(availableNow=True)`` and a checkpoint
in the shared folder, so a stopped job restarts where its last committed
micro-batch ended.  Micro-batches write their results with
``foreachBatch`` to a folder named after the batch id, overwriting it, so a
replayed batch rewrites the same rows and output stays exactly-once.  The
final tables combine the batch outputs with order-free operations (min, sum,
distinct), so results do not depend on how rows were split into batches or
in what order late rows arrived.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.functions.columns import blank_to_null, url_host
from sitereg.operators.dedup import first_per_key
from sitereg.plans.registry import NAME_DEFAULT, STATUS_DEFAULT, TYPE_DEFAULT
from sitereg.plans.sites import extract_websites, responses
from sitereg.session import run_dir
from sitereg.sources.tables import read_table, with_crawl

LATE_SECONDS = 24 * 3600


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream, with the table's schema.

    The file source watches folders; a table stored as a single file is
    watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def drain(stream: DataFrame, batch_fn: Callable[[DataFrame], DataFrame], out_dir: str,
          checkpoint_dir: str) -> None:
    """Run ``stream`` until no input is left, writing ``batch_fn(batch)`` per micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_fn(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(out_dir)
    except Exception as exc:  # no batch has committed yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# ------------------------------------------------------------------ site extraction


def stream_site_extraction(spark: SparkSession, records_path: str, index_lines: DataFrame, state_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract sites from records as they arrive; the Parquet file sink commits each batch once."""
    stream = stream_table(spark, records_path, max_files_per_trigger)
    sites = extract_websites(stream, index_lines)
    query = (sites.writeStream.format("parquet").option("path", f"{state_dir}/sites")
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{state_dir}/sites")


# ------------------------------------------------------------------ fetch monitoring


def _kept_fetches(batch: DataFrame) -> DataFrame:
    late = F.col("logged_at") > F.col("fetched_at") + F.expr(f"interval {LATE_SECONDS} seconds")
    return batch.where(~late).dropDuplicates(["fetch_id"]).select(
        "fetch_id", "archive", "fetched_at", "http_status", "bytes")


def fetch_windows(kept: DataFrame) -> DataFrame:
    """Hourly attempt, failure, archive and byte counts of kept fetch events."""
    events = kept.dropDuplicates(["fetch_id"])
    ok = F.col("http_status") == 200
    return (events.groupBy(F.window("fetched_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.count(F.when(~F.coalesce(ok, F.lit(False)), F.lit(1))).alias("n_failed"),
                 F.count_distinct("archive").alias("n_archives"),
                 F.coalesce(F.sum(F.when(ok, F.col("bytes"))), F.lit(0)).cast("bigint").alias("bytes_ok"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_attempts", "n_failed", "n_archives", "bytes_ok"))


def stream_fetch_windows(spark: SparkSession, fetch_log_path: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop late and repeated fetch events as they stream in; report attempts per hour."""
    drain(stream_table(spark, fetch_log_path, max_files_per_trigger), _kept_fetches,
          f"{state_dir}/kept", f"{state_dir}/checkpoint")
    kept = read_batches(spark, f"{state_dir}/kept", "fetch_id bigint, archive string, fetched_at timestamp, "
                                                    "http_status int, bytes bigint")
    return fetch_windows(kept)


# ------------------------------------------------------------------ capture monitoring


def _capture_rows(crawl_runs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def per_batch(batch: DataFrame) -> DataFrame:
        resp = responses(batch).where(F.col("target_uri").isNotNull())
        rows = with_crawl(resp.select("archive", "target_uri", "warc_date"), crawl_runs)
        # the UTC calendar day, whatever the session's time zone
        utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("warc_date") / 86400).cast("int"))
        return (rows.groupBy("crawl", utc_day.alias("day"), url_host("target_uri").alias("host"),
                             F.col("target_uri").alias("url"))
                .agg(F.count(F.lit(1)).alias("n")))
    return per_batch


def stream_capture_counts(spark: SparkSession, records_path: str, crawl_runs: DataFrame, state_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Captures and distinct URLs per (crawl, day, host); late records count in their own day."""
    drain(stream_table(spark, records_path, max_files_per_trigger), _capture_rows(crawl_runs),
          f"{state_dir}/counts", f"{state_dir}/checkpoint")
    parts = read_batches(spark, f"{state_dir}/counts",
                         "crawl string, day date, host string, url string, n bigint")
    return parts.groupBy("crawl", "day", "host").agg(
        F.sum("n").cast("bigint").alias("n_captures"), F.count_distinct("url").alias("n_urls"))


# ------------------------------------------------------------------ first captures


def _first_rows(batch: DataFrame) -> DataFrame:
    resp = responses(batch).where(F.col("target_uri").isNotNull())
    return resp.groupBy(F.col("target_uri").alias("url")).agg(
        F.min(F.struct("warc_date", "record_id", "archive")).alias("f")
    ).select("url", F.col("f.warc_date").alias("first_seen"), F.col("f.record_id").alias("record_id"),
             F.col("f.archive").alias("archive"))


def stream_first_seen(spark: SparkSession, records_path: str, crawl_runs: DataFrame, state_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each URL once, at its earliest capture; an earlier late record replaces a later one."""
    drain(stream_table(spark, records_path, max_files_per_trigger), _first_rows,
          f"{state_dir}/firsts", f"{state_dir}/checkpoint")
    parts = read_batches(spark, f"{state_dir}/firsts",
                         "url string, first_seen timestamp, record_id bigint, archive string")
    best = parts.groupBy("url").agg(F.min(F.struct("first_seen", "record_id", "archive")).alias("f")) \
        .select("url", "f.first_seen", "f.record_id", "f.archive")
    return with_crawl(best, crawl_runs).select("url", "first_seen", "record_id", "crawl")


# ------------------------------------------------------------------ register upserts


def _reduced_extract_rows(batch: DataFrame) -> DataFrame:
    picked = batch.select(blank_to_null("abn").alias("abn"), "src_row", "source_file",
                          blank_to_null("company_name").alias("company_name"),
                          blank_to_null("status").alias("status"),
                          blank_to_null("company_type").alias("company_type"))
    return first_per_key(picked, ["source_file", "abn"], ["src_row"])


def registry_from_reduced(reduced: DataFrame) -> DataFrame:
    """Each ABN's row of the newest file holding it (smallest src_row within the file), defaults filled."""
    per_file = first_per_key(reduced, ["source_file", "abn"], ["src_row"])
    newest = per_file.groupBy("abn").agg(
        F.max(F.struct("source_file", "company_name", "status", "company_type")).alias("_n"))
    return newest.select(
        "abn",
        F.coalesce("_n.company_name", F.lit(NAME_DEFAULT)).alias("company_name"),
        F.coalesce("_n.status", F.lit(STATUS_DEFAULT)).alias("business_status"),
        F.coalesce("_n.company_type", F.lit(TYPE_DEFAULT)).alias("entity_type"),
        F.col("_n.source_file").alias("source_file"))


def stream_registry_upsert(spark: SparkSession, extract_path: str, state_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply register rows as their files land; replaying a file changes nothing."""
    drain(stream_table(spark, extract_path, max_files_per_trigger), _reduced_extract_rows,
          f"{state_dir}/reduced", f"{state_dir}/checkpoint")
    reduced = read_batches(spark, f"{state_dir}/reduced",
                           "abn string, src_row bigint, source_file string, company_name string, "
                           "status string, company_type string")
    return registry_from_reduced(reduced.drop("batch_id"))


# ---------------------------------------------------------------- jobs


# Each job drains its stream into a new state folder; given one of an earlier call, it goes on from there.


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def streaming_site_extraction_job(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Sites extracted as a stream of archive records, exactly once."""
    return stream_site_extraction(spark, _path(base, "warc_records"), read_table(spark, base, "index_lines"),
                                  state_dir or run_dir(spark, "stream-sites"))


def fetch_failure_windows_job(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Hourly fetch attempts, failures, archives and bytes from the streamed fetch log."""
    return stream_fetch_windows(spark, _path(base, "fetch_log"), state_dir or run_dir(spark, "stream-fetch"))


def streaming_capture_counts_job(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Captures and distinct URLs per crawl, day and host from streamed records."""
    return stream_capture_counts(spark, _path(base, "warc_records"), read_table(spark, base, "crawl_runs"),
                                 state_dir or run_dir(spark, "stream-captures"))


def first_seen_sites_job(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Each URL once, at its first capture, from streamed records."""
    return stream_first_seen(spark, _path(base, "warc_records"), read_table(spark, base, "crawl_runs"),
                             state_dir or run_dir(spark, "stream-first-seen"))


def streaming_registry_upsert_job(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """The registry after streaming every extract in, file by file."""
    return stream_registry_upsert(spark, _path(base, "registry_extract"), state_dir or run_dir(spark, "stream-registry"))
