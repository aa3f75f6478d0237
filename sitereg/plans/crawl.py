"""Crawl-side reports: index questions, download outcomes, coverage and capture statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitereg.functions.columns import url_host
from sitereg.functions.pages import page_fields
from sitereg.operators.parallelism import spread
from sitereg.plans.sites import (accepted_sites_from_tables, in_indexed_archives, qualifying_responses, responses,
                                 sites_from_tables)
from sitereg.sources.index import first_captures, indexed_archives, lookup_archives, parse_index
from sitereg.session import run_dir
from sitereg.sinks.tables import write_table
from sitereg.sources.tables import read_table, with_crawl

# Parameters of the index questions the pipeline asks before downloading.
LOOKUP_CRAWL = "CRAWL-2026-10"
LOOKUP_DOMAIN = "*.com.au"
DATA_BASE_URL = "https://data.crawl.example/"
INDEX_LIMIT = 50
MAX_ATTEMPTS = 3
FREQUENT_TITLE_SHARE = 0.005


def strip_unicode(c) -> Column:
    """Remove Unicode whitespace (as Python's ``str.strip``) from both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def fetch_status(fetch_log: DataFrame) -> DataFrame:
    """Per archive: did its deciding (last) download attempt work?

    Repeated deliveries of one fetch_id count once.  The deciding attempt has
    the highest attempt number, then the latest fetched_at, then the highest
    fetch_id.
    """
    attempts = fetch_log.dropDuplicates(["fetch_id"])
    per = attempts.groupBy("archive").agg(
        F.max(F.struct("attempt", "fetched_at", "fetch_id", "http_status", "error", "bytes")).alias("_d"),
        F.count_distinct("fetch_id").alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    ok = F.coalesce(F.col("_d.http_status") == 200, F.lit(False))
    return per.select(
        "archive", ok.alias("ok"), "attempts", F.col("_d.http_status").alias("last_status"),
        F.col("_d.error").alias("last_error"), F.when(ok, F.col("_d.bytes")).alias("bytes"),
        "first_fetched_at", "last_fetched_at")


def indexed_filenames(captures: DataFrame) -> DataFrame:
    return captures.where(F.col("filename").isNotNull()).select(F.col("filename").alias("archive")).distinct()


def retry_plan(captures: DataFrame, status: DataFrame) -> DataFrame:
    """Indexed archives still to fetch: never tried, or failed with attempts left."""
    joined = indexed_filenames(captures).join(status.select("archive", "ok", "attempts", "last_error"),
                                              "archive", "left")
    todo = F.col("ok").isNull() | (~F.col("ok") & (F.col("attempts") < MAX_ATTEMPTS))
    return joined.where(todo).select("archive", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                                     "last_error")


def archive_gaps(captures: DataFrame, records: DataFrame, status: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Indexed archives never read, with their captures and download outcome."""
    named = (captures.where(F.col("filename").isNotNull())
             .groupBy(F.col("filename").alias("archive")).agg(F.count(F.lit(1)).alias("n_captures")))
    unread = named.join(records.select("archive").distinct(), "archive", "left_anti")
    out = with_crawl(unread, crawl_runs).join(status.select("archive", F.col("ok").alias("fetch_ok")),
                                              "archive", "left")
    return out.select("archive", "crawl", "n_captures", "fetch_ok")


def capture_hosts(records: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    resp = responses(records).where(F.col("target_uri").isNotNull())
    return with_crawl(resp.select("archive", "target_uri", "warc_date"), crawl_runs).withColumn(
        "host", url_host("target_uri"))


def approx_distinct_hosts(records: DataFrame, crawl_runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct hosts per crawl (about 1% relative error)."""
    hosts = capture_hosts(records, crawl_runs)
    return hosts.groupBy("crawl").agg(
        F.approx_count_distinct("host", rsd).alias("n_hosts_est"),
        F.approx_count_distinct(F.when(F.col("host").endswith(".com.au"), F.col("host")), rsd)
        .alias("com_au_hosts_est"))


def payload_size_quantiles(records: DataFrame, crawl_runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 and exact maximum of response payload sizes per crawl."""
    sized = with_crawl(responses(records).select("archive", F.octet_length("payload").alias("size")), crawl_runs)
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (sized.groupBy("crawl").agg(q.alias("_q"), F.max("size").alias("max_bytes"))
            .select("crawl", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
                    F.col("max_bytes").cast("bigint")))


def latest_capture(records: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Each URL's newest response record (ties: larger archive, then larger record_no)."""
    resp = responses(records).where(F.col("target_uri").isNotNull())
    per = resp.groupBy(F.col("target_uri").alias("url")).agg(
        F.max(F.struct("warc_date", "archive", "record_no", "record_id")).alias("_l"),
        F.count(F.lit(1)).alias("n_captures"))
    flat = per.select("url", F.col("_l.record_id").alias("record_id"), F.col("_l.archive").alias("archive"),
                      F.col("_l.record_no").alias("record_no"), F.col("_l.warc_date").alias("warc_date"),
                      "n_captures")
    return with_crawl(flat, crawl_runs).select("url", "record_id", "archive", "record_no", "warc_date",
                                               "crawl", "n_captures")


def title_changes(records: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """URLs whose title differs between consecutive crawls that captured them."""
    # titles are read where the pages are, so that no payload is shuffled to find the latest
    titles = spread(responses(records).where(F.col("target_uri").isNotNull()), records).select(
        "archive", F.col("target_uri").alias("url"), "warc_date", "record_id", page_fields(F.col("payload")).title.alias("title"))
    pages = (with_crawl(titles, crawl_runs).groupBy("url", "crawl")
             .agg(F.max(F.struct("warc_date", "record_id", "title")).title.alias("title")))
    runs = crawl_runs.select(F.col("crawl_id").alias("crawl"), "started_at")
    ordered = pages.join(F.broadcast(runs), "crawl")
    w = Window.partitionBy("url").orderBy("started_at")
    pairs = ordered.select(
        "url", F.lag("crawl").over(w).alias("old_crawl"), F.col("crawl").alias("new_crawl"),
        F.lag("title").over(w).alias("old_title"), F.col("title").alias("new_title"))
    return pairs.where(F.col("old_crawl").isNotNull() & ~F.col("old_title").eqNullSafe(F.col("new_title"))) \
        .select("url", "old_crawl", "new_crawl", "old_title", "new_title")


def frequent_titles(sites: DataFrame, share: float = FREQUENT_TITLE_SHARE) -> DataFrame:
    """Titles held by at least ``share`` of the titled site rows, with exact counts.

    Counting is a partial-then-final aggregate, exact and as cheap as a
    sketch; only the row total comes back to the driver, as one number.
    """
    titled = sites.where(F.col("company_name").isNotNull())
    n = titled.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = titled.groupBy("company_name").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(share * n))


def industry_counts(accepted: DataFrame) -> DataFrame:
    industry = strip_unicode("industry")
    label = F.when(F.col("industry").isNull() | (industry == ""), F.lit("Unknown")).otherwise(industry)
    return accepted.groupBy(label.alias("industry")).agg(F.count(F.lit(1)).alias("n_sites"))


def response_pages(records: DataFrame, index_lines: DataFrame) -> DataFrame:
    """Every response with its page fields and whether extract_websites takes it."""
    captures, _ = parse_index(index_lines)
    archives = indexed_archives(captures).withColumn("_indexed", F.lit(True))
    # decoded where they are read, so that no payload is shuffled to meet a long list of archives
    pages = spread(responses(records), records).select("archive", "record_no", "target_uri", page_fields(F.col("payload")).alias("p"))
    qualifies = F.coalesce(F.col("_indexed"), F.lit(False)) & F.coalesce(
        F.col("target_uri").contains(".com.au"), F.lit(False))
    return pages.join(archives, "archive", "left").select("archive", "record_no", qualifies.alias("is_site"), "p")


def archive_yield(records: DataFrame, index_lines: DataFrame) -> DataFrame:
    """Per archive: records, responses, site rows and how many of them carry a title or industry."""
    counts = records.groupBy("archive").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("rec_type") == "response", F.lit(1))).alias("n_responses"))
    pages = response_pages(records, index_lines)
    site = F.col("is_site")
    page_counts = pages.groupBy("archive").agg(
        F.count(F.when(site, F.lit(1))).alias("n_com_au"),
        F.count(F.when(site & F.col("p.title").isNotNull() & (F.col("p.title") != ""), F.lit(1))).alias("n_titled"),
        F.count(F.when(site & F.col("p.industry").isNotNull(), F.lit(1))).alias("n_industry"),
        F.count(F.when(F.col("p.title_error").isNotNull(), F.lit(1))).alias("n_title_errors"))
    zero = F.lit(0).cast("bigint")
    return counts.join(page_counts, "archive", "left").select(
        "archive", "n_records", "n_responses",
        *[F.coalesce(c, zero).alias(c) for c in ("n_com_au", "n_titled", "n_industry", "n_title_errors")])


def crawl_coverage(crawl_runs: DataFrame, index_lines: DataFrame, fetch_log: DataFrame,
                   records: DataFrame, sites: DataFrame) -> DataFrame:
    """Per crawl: index lines, archives named, fetched and read, responses and distinct sites."""
    captures, _ = parse_index(index_lines)
    runs = crawl_runs.select(F.col("crawl_id"), "archive_prefix")
    lines = index_lines.groupBy(F.col("crawl").alias("crawl_id")).agg(F.count(F.lit(1)).alias("index_lines_n"))
    named = (captures.where(F.col("filename").isNotNull()).groupBy(F.col("crawl").alias("crawl_id"))
             .agg(F.count_distinct("filename").alias("archives_indexed")))
    fetched = (with_crawl(fetch_status(fetch_log).where("ok").select("archive"), crawl_runs)
               .groupBy(F.col("crawl").alias("crawl_id")).agg(F.count_distinct("archive").alias("archives_fetched")))
    read = (with_crawl(records.select("archive", "rec_type"), crawl_runs)
            .groupBy(F.col("crawl").alias("crawl_id"))
            .agg(F.count_distinct("archive").alias("archives_read"),
                 F.count(F.when(F.col("rec_type") == "response", F.lit(1))).alias("responses")))
    site_counts = (with_crawl(sites.select("archive", "url"), crawl_runs)
                   .groupBy(F.col("crawl").alias("crawl_id")).agg(F.count_distinct("url").alias("sites")))
    out = runs.select("crawl_id")
    for part in (lines, named, fetched, read, site_counts):
        out = out.join(part, "crawl_id", "left")
    cols = ("index_lines_n", "archives_indexed", "archives_fetched", "archives_read", "responses", "sites")
    return out.select("crawl_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# ---------------------------------------------------------------- jobs


def _captures(spark: SparkSession, base: str) -> DataFrame:
    return parse_index(read_table(spark, base, "index_lines"))[0]


def index_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed capture rows of every index line that is a JSON object.

    Lines that are not JSON objects are written to a quarantine table with
    their line_id, crawl and text.
    """
    captures, quarantine = parse_index(read_table(spark, base, "index_lines"))
    write_table(quarantine, run_dir(spark, "index-scan"), "index_quarantine")
    return captures


def index_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Index lines that are not JSON objects (cut-short text included), kept for the quarantine log."""
    return parse_index(read_table(spark, base, "index_lines"))[1]


def index_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """Archives of crawl CRAWL-2026-10 holding *.com.au captures, with download URL and file name."""
    return lookup_archives(_captures(spark, base), LOOKUP_CRAWL, LOOKUP_DOMAIN, DATA_BASE_URL)


def index_first_captures_job(spark: SparkSession, base: str) -> DataFrame:
    """The first 50 matching captures of crawl CRAWL-2026-10: the capped index query."""
    return first_captures(_captures(spark, base), LOOKUP_CRAWL, LOOKUP_DOMAIN, INDEX_LIMIT)


def archive_fetch_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether each archive's deciding download attempt worked, repeated deliveries counted once."""
    return fetch_status(read_table(spark, base, "fetch_log"))


def fetch_retry_plan_job(spark: SparkSession, base: str) -> DataFrame:
    """Indexed archives still to fetch after a stop: never tried, or failed with attempts left."""
    return retry_plan(_captures(spark, base), fetch_status(read_table(spark, base, "fetch_log")))


def index_archive_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    """Archives the index names but no record comes from, with captures and download outcome."""
    return archive_gaps(_captures(spark, base), read_table(spark, base, "warc_records"),
                        fetch_status(read_table(spark, base, "fetch_log")), read_table(spark, base, "crawl_runs"))


def approx_distinct_hosts_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct hosts (and .com.au hosts) captured per crawl."""
    return approx_distinct_hosts(read_table(spark, base, "warc_records"), read_table(spark, base, "crawl_runs"))


def payload_size_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50/p90/p99 and the maximum response size per crawl."""
    return payload_size_quantiles(read_table(spark, base, "warc_records"), read_table(spark, base, "crawl_runs"))


def latest_capture_per_url_job(spark: SparkSession, base: str) -> DataFrame:
    """Each URL's newest capture across all crawls, with its capture count."""
    return latest_capture(read_table(spark, base, "warc_records"), read_table(spark, base, "crawl_runs"))


def title_changes_between_crawls_job(spark: SparkSession, base: str) -> DataFrame:
    """URLs whose page title changed between consecutive crawls."""
    return title_changes(read_table(spark, base, "warc_records"), read_table(spark, base, "crawl_runs"))


def frequent_titles_job(spark: SparkSession, base: str) -> DataFrame:
    """Titles used by at least 0.5% of the extracted sites: generic titles that break name matching."""
    return frequent_titles(sites_from_tables(spark, base))


def industry_site_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Loaded sites per declared industry ('Unknown' when none)."""
    return industry_counts(accepted_sites_from_tables(spark, base))


def archive_yield_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Per archive: records, responses and how many became usable site rows."""
    return archive_yield(read_table(spark, base, "warc_records"), read_table(spark, base, "index_lines"))


def crawl_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: index lines, archives named, fetched and read, responses and distinct sites."""
    return crawl_coverage(read_table(spark, base, "crawl_runs"), read_table(spark, base, "index_lines"),
                          read_table(spark, base, "fetch_log"), read_table(spark, base, "warc_records"),
                          in_indexed_archives(qualifying_responses(read_table(spark, base, "warc_records"))
                                              .select("archive", F.col("target_uri").alias("url")),
                                              read_table(spark, base, "index_lines")))
