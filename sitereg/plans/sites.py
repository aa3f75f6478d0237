"""From archive records to the websites table.

``extract_websites`` keeps the ``.com.au`` responses of the archives the index
points at and reads each page's title and industry tag; ``load_websites``
applies the websites table's rules: length limits, one row per URL and ids
numbered by URL.  ``page_title_industry`` and ``http_body_decode`` expose the
per-record decoding for every response, whatever its host.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.functions.columns import host_has_suffix, text_length, url_host
from sitereg.functions.pages import http_parts, page_fields
from sitereg.operators.dedup import first_per_key
from sitereg.operators.numbering import number_rows
from sitereg.operators.parallelism import spread
from sitereg.sources.index import indexed_archives, parse_index
import logging

from sitereg.session import run_dir, shared_dir
from sitereg.sinks.tables import append, materialize, write_table
from sitereg.sources.tables import read_table
from sitereg.sources.warc import read_records_at

log = logging.getLogger(__name__)

SITE_COLUMNS = ("archive", "record_no", "url", "company_name", "industry")
WEBSITE_COLUMNS = ("website_id", "url", "company_name", "industry", "crawl_date", "extracted_at")
# Column limits of the websites table, in characters.
WEBSITE_LIMITS = (("url", 255, "url_too_long"), ("company_name", 255, "name_too_long"),
                  ("industry", 100, "industry_too_long"))


def load_timestamp(as_of: dt.datetime | None = None) -> Column:
    """One load time shared by every row: the given ``as_of`` or the query's start time."""
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()


def responses(records: DataFrame) -> DataFrame:
    return records.where(F.col("rec_type") == "response")


def in_indexed_archives(rows: DataFrame, index_lines: DataFrame, suffix: str = ".com.au") -> DataFrame:
    """The rows whose archive the index names.  Narrow rows are best: a long list of archives makes this a shuffle."""
    captures, _ = parse_index(index_lines)
    return rows.join(indexed_archives(captures, suffix).select("archive").distinct(), "archive")


def qualifying_responses(records: DataFrame, match: str = "substring", suffix: str = ".com.au") -> DataFrame:
    """Response records whose URL qualifies as a site.

    ``match='substring'`` keeps a non-null URL that contains the suffix
    anywhere (query string included, case-sensitive); ``match='host'`` keeps a
    URL whose host (user info removed, any case) ends with it.
    """
    uri = F.col("target_uri")
    if match == "substring":
        cond = uri.isNotNull() & uri.contains(suffix)
    elif match == "host":
        cond = uri.isNotNull() & F.coalesce(host_has_suffix(url_host(uri, strip_userinfo=True), suffix),
                                            F.lit(False))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return responses(records).where(cond)


def site_pages(records: DataFrame, match: str = "substring", find: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Site rows of all archives with the record id and extraction problems of each page, from one decoding pass.

    With ``find``, the column ``mentions`` lists the page's matches of that pattern; ``keep`` names
    further columns of the records.
    """
    picked = spread(qualifying_responses(records, match).select(
        "archive", "record_no", "record_id", *keep, "target_uri", "payload"), records)
    return picked.select(
        "archive", "record_no", "record_id", *keep, F.col("target_uri").alias("url"),
        page_fields(F.col("payload"), find=find).alias("p"),
    ).select("archive", "record_no", "record_id", "url", *keep, *(["p.mentions"] if find else []), F.col("p.title").alias("company_name"),
             F.col("p.industry").alias("industry"), F.col("p.title_error").alias("title_error"),
             F.col("p.meta_error").alias("meta_error"))


def extract_site_pages(records: DataFrame, index_lines: DataFrame, match: str = "substring",
                       find: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``site_pages`` of the indexed archives.

    Pages are decoded where they are read; only what they gave is matched with the archives.
    """
    return in_indexed_archives(site_pages(records, match, find, keep), index_lines)


def extract_websites(records: DataFrame, index_lines: DataFrame, match: str = "substring") -> DataFrame:
    """One site row per qualifying response: archive, record_no, url, company_name, industry."""
    return extract_site_pages(records, index_lines, match).select(*SITE_COLUMNS)


def indexed_sites(index_lines: DataFrame, root: str, suffix: str = ".com.au") -> tuple[DataFrame, DataFrame]:
    """Sites of the single records that the index locates in the archives under ``root``: ``(sites, errors)``.

    No other bytes of the archives are read.  ``sites`` has one row per
    response whose URL host ends with ``suffix``, however often the index names
    it; ``errors`` one per index line of such a URL that leads to no response,
    with the reason.
    """
    shared_dir(index_lines.sparkSession)
    captures, _ = parse_index(index_lines)
    host = url_host("url", strip_userinfo=True)
    lines = captures.where(F.coalesce(host_has_suffix(host, suffix), F.lit(False))).select(
        "line_id", "crawl", "url", F.col("filename").alias("archive"), "offset", "length")
    found = read_records_at(lines, root)
    error = F.coalesce("error", F.when(F.col("rec_type").eqNullSafe("response"), None).otherwise("not a response"))
    # what the pages gave is stored, so that they are fetched once for both results
    pages = found.select(
        "archive", "offset", F.col("target_uri").alias("url"), F.col("warc_date").alias("captured_at"), error.alias("error"),
        page_fields(F.coalesce("payload", F.lit(b""))).alias("p")).select(
        "archive", "offset", "url", "captured_at", "error", F.col("p.title").alias("company_name"), "p.industry").checkpoint(eager=True)
    sites = pages.where(F.col("error").isNull() & F.coalesce(host_has_suffix(host, suffix), F.lit(False)))
    failed = pages.where(F.col("error").isNotNull()).select("archive", "offset", "error")
    placed = F.col("archive").isNotNull() & F.col("offset").isNotNull() & F.col("length").isNotNull()
    errors = lines.join(failed, ["archive", "offset"], "left").withColumn(
        "error", F.when(placed, F.col("error")).otherwise("no place given")).where(F.col("error").isNotNull())
    return (sites.select("archive", "url", "captured_at", "company_name", "industry"),
            errors.select("line_id", "crawl", "url", "archive", "offset", "length", "error"))


def page_title_industry(records: DataFrame) -> DataFrame:
    """Title, industry and extraction problems of every response record."""
    return spread(responses(records), records).select(
        "record_id", F.col("target_uri").alias("url"), page_fields(F.col("payload")).alias("p"),
    ).select("record_id", "url", F.col("p.title").alias("title"), F.col("p.industry").alias("industry"),
             F.col("p.title_error").alias("title_error"), F.col("p.meta_error").alias("meta_error"))


def http_body_decode(records: DataFrame) -> DataFrame:
    """Status code, content type, charset and decoded body bytes of every response record."""
    return spread(responses(records), records).select("record_id", http_parts(F.col("payload")).alias("h")).select(
        "record_id", "h.http_status", "h.content_type", "h.declared_charset", "h.body", "h.error")


def extraction_errors(page_fields_df: DataFrame) -> DataFrame:
    """One row per record and problem found while reading its page."""
    title = page_fields_df.where(F.col("title_error").isNotNull()).select(
        "record_id", "url", F.col("title_error").alias("kind"))
    meta = page_fields_df.where(F.col("meta_error")).select(
        "record_id", "url", F.lit("meta_without_content").alias("kind"))
    return title.unionByName(meta)


def reject_reason(sites: DataFrame) -> Column:
    reason = F.lit(None).cast("string")
    for column, limit, label in reversed(WEBSITE_LIMITS):
        reason = F.when(text_length(column) > limit, F.lit(label)).otherwise(reason)
    return reason


def load_websites(sites: DataFrame, as_of: dt.datetime | None = None,
                  stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply the websites table's rules; return ``(accepted, rejects)``.

    Rejected: values over the column limits, then every row but the first per
    URL (by archive, record_no) as ``duplicate_url``.  Accepted rows are
    numbered 1..n by URL in binary order.  With rows ``stored`` before, their
    URLs are duplicates too, and the numbers go on after their largest id.
    """
    # the rows are read three times (limits, first per URL, duplicates) and the
    # numbering samples them again: decode the pages once and reuse the result
    tagged = sites.select(*SITE_COLUMNS).withColumn("reason", reject_reason(sites)).checkpoint(eager=True)
    too_long = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    firsts, largest = first_per_key(valid, ["url"], ["archive", "record_no"]), 0
    if stored is not None:
        firsts = firsts.join(stored.select("url"), "url", "left_anti").select(*SITE_COLUMNS)
        largest = stored.agg(F.max("website_id")).first()[0] or 0
    duplicates = (valid.join(firsts.select("archive", "record_no"), ["archive", "record_no"], "left_anti")
                  .withColumn("reason", F.lit("duplicate_url")))
    rejects = too_long.unionByName(duplicates)
    numbered = number_rows(firsts, ["url"], "website_id")
    accepted = numbered.select(
        (F.col("website_id") + largest).alias("website_id"), "url", "company_name", "industry",
        F.lit(None).cast("date").alias("crawl_date"),
        load_timestamp(as_of).alias("extracted_at"),
        "archive", "record_no",
    )
    return accepted, rejects


def website_table(accepted: DataFrame) -> DataFrame:
    """The websites table's columns of accepted rows."""
    return accepted.select(*WEBSITE_COLUMNS)


# ---------------------------------------------------------------- jobs


def sites_from_tables(spark: SparkSession, base: str, match: str = "substring") -> DataFrame:
    return extract_websites(read_table(spark, base, "warc_records"), read_table(spark, base, "index_lines"), match)


def accepted_sites_from_tables(spark: SparkSession, base: str) -> DataFrame:
    accepted, _ = load_websites(sites_from_tables(spark, base))
    return accepted


def extract_websites_job(spark: SparkSession, base: str) -> DataFrame:
    """Sites of the indexed archives: one row per .com.au response record.

    Writes the sites snapshot and the extraction error log (one row per page
    whose markup or encoding defeated extraction), appends all sites to the
    catalog table ``websites`` with the ids after its largest, logs the row
    counts, and returns the snapshot as written.  ``load_websites`` applies that
    table's rules.
    """
    out = run_dir(spark, "extract-websites")
    pages = extract_site_pages(read_table(spark, base, "warc_records"),
                               read_table(spark, base, "index_lines")).checkpoint(eager=True)
    write_table(extraction_errors(pages), out, "extraction_errors")
    sites = write_table(pages.select(*SITE_COLUMNS), out, "sites")
    largest = spark.table("websites").agg(F.max("website_id")).first()[0] if spark.catalog.tableExists("websites") else None
    numbered = number_rows(sites, ["url", "archive", "record_no"], "website_id").select(
        (F.col("website_id") + (largest or 0)).alias("website_id"), "url", "company_name", "industry",
        F.lit(None).cast("date").alias("crawl_date"), load_timestamp().alias("extracted_at"))
    total = append(numbered, "websites", f"{out}/websites")
    log.info("extracted %d site rows into %s; websites now has %d", sites.count(), out, total)
    return sites


def com_au_host_sites_job(spark: SparkSession, base: str) -> DataFrame:
    """As extract_websites, keeping a response only when its URL host ends with .com.au."""
    return sites_from_tables(spark, base, match="host")


def load_websites_job(spark: SparkSession, base: str) -> DataFrame:
    """Accepted websites rows: one per URL, numbered by URL, with load stamps.

    Replaces the catalog table ``websites``, writes a rejects table (rows over the
    column limits or repeating a URL, with the reason) and returns the table as written.
    """
    out = run_dir(spark, "load-websites")
    accepted, rejects = load_websites(sites_from_tables(spark, base))
    write_table(rejects, out, "website_rejects")
    materialize(website_table(accepted), "websites", f"{out}/websites")
    return spark.read.parquet(f"{out}/websites")


def page_title_industry_job(spark: SparkSession, base: str) -> DataFrame:
    """Title, industry and extraction problems of every response record."""
    return page_title_industry(read_table(spark, base, "warc_records"))


def http_body_decode_job(spark: SparkSession, base: str) -> DataFrame:
    """Status, content type, charset and decoded body of every response record."""
    return http_body_decode(read_table(spark, base, "warc_records"))


def extraction_error_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Pages whose markup or encoding defeated extraction, one row per problem."""
    return extraction_errors(page_title_industry(read_table(spark, base, "warc_records")))
