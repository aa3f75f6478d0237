"""Publishing: snapshots, staging tables, the full refresh, crawl merges and resumable extraction."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.operators.numbering import number_rows
from sitereg.plans.mapping import name_mapping
from sitereg.plans.quality import unique_abn_test, unique_abn_violations
from sitereg.plans.registry import clean_registry, newest_extract
from sitereg.plans.sites import (SITE_COLUMNS, WEBSITE_COLUMNS, extract_websites, in_indexed_archives, load_timestamp,
                                 load_websites, site_pages, website_table)
from sitereg.session import run_dir
from sitereg.sinks.tables import materialize, point, write_parquet
from sitereg.sources.tables import read_table, with_crawl

log = logging.getLogger(__name__)

#: Tables that a full refresh replaces under their names in the catalog.
PUBLISHED = ("websites", "abr_data", "stg_websites", "stg_abr", "website_abr_mapping")

#: Batches of a resumable extraction, unless their size is given: a stop loses at most the work of one.
RESUME_BATCHES = 4


class RefreshFailed(RuntimeError):
    """A refresh stopped before publishing the mapping."""


@dataclass
class RefreshResult:
    out_dir: str
    mapping_path: str
    row_counts: dict[str, int] = field(default_factory=dict)


def refresh(spark: SparkSession, base: str, out_dir: str, as_of: dt.datetime | None = None,
            source_file: str | None = None) -> RefreshResult:
    """Extract sites, clean the registry, load both, stage, test, then publish the mapping.

    Each output is written under ``out_dir`` and counted as read back.  The
    ABN uniqueness test and the non-empty checks run on the staged tables
    before the mapping is published (from ``source_file``, by default the
    newest extract); a failure raises ``RefreshFailed`` and
    publishes nothing.  After that, the catalog's names (``PUBLISHED``) are
    switched to the new tables.
    """
    inputs = [f"{base.rstrip('/')}/{n}.parquet" for n in ("warc_records", "index_lines", "registry_extract")]
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        counts[name] = write_parquet(df, path, inputs)
        log.info("wrote %s: %d rows", name, counts[name])
        return spark.read.parquet(path)

    sites = write("sites_extracted", extract_websites(read_table(spark, base, "warc_records"),
                                                      read_table(spark, base, "index_lines")))
    accepted, rejects = load_websites(sites, as_of)
    websites = write("websites", website_table(accepted))
    write("website_rejects", rejects)
    raw = read_table(spark, base, "registry_extract")
    source_file = source_file or newest_extract(raw)
    counts["registry_raw"] = raw.where(F.col("source_file") == F.lit(source_file)).count()
    registry = write("abr_data", clean_registry(raw, source_file, as_of))
    stg_websites = write("stg_websites", websites)
    stg_abr = write("stg_abr", registry)
    write("unique_abn_failures", unique_abn_violations(stg_abr))
    summary = unique_abn_test(stg_abr).first()
    if summary["failures"]:
        raise RefreshFailed(f"ABN uniqueness test failed: {summary['failures']} duplicated values")
    if counts["abr_data"] == 0 or counts["websites"] == 0:
        raise RefreshFailed("the clean registry or the websites table is empty")
    write("website_abr_mapping", name_mapping(stg_websites, stg_abr))
    for name in PUBLISHED:
        point(spark, name, f"{out_dir}/{name}")
    return RefreshResult(out_dir, f"{out_dir}/website_abr_mapping", counts)


def snapshot_registry(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Replace the Parquet folder ``target`` with the clean registry; refuse a folder the job reads."""
    source = f"{base.rstrip('/')}/registry_extract.parquet"
    clean = clean_registry(read_table(spark, base, "registry_extract"))
    write_parquet(clean, target, [source])
    return spark.read.parquet(target)


def materialize_models(websites: DataFrame, registry: DataFrame, mapping: DataFrame,
                       location: str | None = None) -> dict[str, int]:
    """Store the staging copies and the mapping as catalog tables, each replacing the old one."""
    def where(name: str) -> str | None:
        return f"{location}/{name}" if location else None

    return {
        "stg_abr": materialize(registry, "stg_abr", where("stg_abr")),
        "stg_websites": materialize(website_table(websites), "stg_websites", where("stg_websites")),
        "website_abr_mapping": materialize(mapping, "website_abr_mapping", where("website_abr_mapping")),
    }


def sites_of_crawls(sites: DataFrame, crawl_runs: DataFrame, crawls: list[str]) -> DataFrame:
    return with_crawl(sites, crawl_runs).where(F.col("crawl").isin(*crawls)).select(*SITE_COLUMNS)


def merge_sites(existing: DataFrame, update: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Upsert ``update`` rows into the ``existing`` websites table by url.

    URLs in both keep their id and take the update's name and industry; new
    URLs are numbered after the current maximum id in url order; rows only in
    the existing table stay as they are.
    """
    stamp = load_timestamp(as_of)
    old = existing.select(*WEBSITE_COLUMNS).alias("o")
    new = update.select("url", "company_name", "industry").alias("n")
    # the current maximum id is one number, read once
    max_id = existing.agg(F.max("website_id")).first()[0] or 0
    in_old = F.col("o.website_id").isNotNull()
    in_new = F.col("_in_new")
    both = old.join(new.withColumn("_in_new", F.lit(True)), "url", "full_outer")
    changed = in_old & in_new & ~(F.col("o.company_name").eqNullSafe(F.col("n.company_name"))
                                  & F.col("o.industry").eqNullSafe(F.col("n.industry")))
    updated = both.where(in_old).select(
        F.col("o.website_id").alias("website_id"), "url",
        F.when(in_new, F.col("n.company_name")).otherwise(F.col("o.company_name")).alias("company_name"),
        F.when(in_new, F.col("n.industry")).otherwise(F.col("o.industry")).alias("industry"),
        F.col("o.crawl_date").alias("crawl_date"),
        F.when(changed, stamp).otherwise(F.col("o.extracted_at")).alias("extracted_at"))
    inserted = number_rows(both.where(~in_old).select("url", F.col("n.company_name").alias("company_name"),
                                                      F.col("n.industry").alias("industry")),
                           ["url"], "_seq")
    inserted = inserted.select((F.col("_seq") + F.lit(max_id)).alias("website_id"), "url", "company_name",
                               "industry", F.lit(None).cast("date").alias("crawl_date"), stamp.alias("extracted_at"))
    return updated.unionByName(inserted)


def merge_new_crawl(spark: SparkSession, base: str, table_dir: str, existing_crawls: list[str],
                    new_crawl: str) -> DataFrame:
    """Load the earlier crawls' sites into ``table_dir``, then upsert the new crawl's sites in place."""
    runs = read_table(spark, base, "crawl_runs")
    sites = extract_websites(read_table(spark, base, "warc_records"), read_table(spark, base, "index_lines"))
    existing, _ = load_websites(sites_of_crawls(sites, runs, existing_crawls))
    inputs = [f"{base.rstrip('/')}/warc_records.parquet"]
    write_parquet(website_table(existing), f"{table_dir}/websites", inputs)
    update, update_rejects = load_websites(sites_of_crawls(sites, runs, [new_crawl]))
    write_parquet(update_rejects, f"{table_dir}/update_rejects", inputs)
    current = spark.read.parquet(f"{table_dir}/websites")
    # the merged rows are checkpointed before the table they were read from is replaced
    merged = merge_sites(current, update).checkpoint(eager=True)
    write_parquet(merged, f"{table_dir}/websites", inputs)
    return spark.read.parquet(f"{table_dir}/websites")


# ------------------------------------------------------------ resumable extraction


def resumable_extract(spark: SparkSession, base: str, state_dir: str, archives_per_batch: int | None = None,
                      stop_after: int | None = None) -> DataFrame:
    """Extract sites batch by batch of archives, recording each finished batch durably.

    A batch's rows are written to their own folder; only after that write
    commits is a completion record naming the batch's archives appended to
    ``state_dir/done``.  A restart skips archives with a completion record
    and never reads folders of unfinished batches, so partial output is
    discarded.  The result reads only recorded batches: exactly one full
    run's rows, wherever an earlier run stopped.  By default a run has
    ``RESUME_BATCHES`` equal batches: each costs a pass over the records, so
    their number must not grow with the archives.  ``stop_after`` ends the run
    after that many batches (to exercise restarts).
    """
    records = read_table(spark, base, "warc_records")
    index_lines = read_table(spark, base, "index_lines")
    done_dir = f"{state_dir}/done"
    done = _read_done(spark, done_dir)
    todo = records.select("archive").distinct()
    if done is not None:
        todo = todo.join(done.select("archive"), "archive", "left_anti")
    numbered = number_rows(todo, ["archive"], "_n")
    size = archives_per_batch or max(1, -(-numbered.count() // RESUME_BATCHES))
    # the index is read once, not in each batch; archives that it doesn't name are done without giving rows
    indexed = in_indexed_archives(numbered.select("archive"), index_lines).withColumn("indexed", F.lit(True))
    batches = numbered.join(indexed, "archive", "left").select(
        "archive", "indexed", F.floor((F.col("_n") - 1) / size).cast("bigint").alias("batch")).checkpoint(eager=True)
    # batches are ranges of archive names, which the scans can be limited to
    ranges = batches.groupBy("batch").agg(F.min("archive").alias("first"), F.max("archive").alias("last")).orderBy("batch").collect()
    run_tag = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    for i, (batch, first, last) in enumerate(ranges):
        if stop_after is not None and i >= stop_after:
            break
        members = batches.where(F.col("batch") == batch)
        part = f"{state_dir}/parts/{run_tag}-{batch}"
        rows = site_pages(records.where(F.col("archive").between(first, last))).select(*SITE_COLUMNS)
        rows.join(members.where("indexed"), "archive", "left_semi").withColumn("part", F.lit(part)).write.mode("overwrite").parquet(part)
        members.select("archive", F.lit(part).alias("part")).write.mode("append").parquet(done_dir)
    return read_resumed(spark, state_dir)


def _read_done(spark: SparkSession, done_dir: str) -> DataFrame | None:
    try:
        # with its columns named, a folder that a stopped write left without files reads as empty
        return spark.read.schema("archive string, part string").parquet(done_dir)
    except Exception as exc:  # an absent folder means nothing is done yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_resumed(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rows of every recorded batch, each archive's rows taken from its recorded part."""
    done = _read_done(spark, f"{state_dir}/done")
    parts = [] if done is None else [r["part"] for r in done.select("part").distinct().collect()]
    if not parts:
        return spark.createDataFrame([], "archive string, record_no int, url string, "
                                         "company_name string, industry string")
    rows = spark.read.parquet(*parts)
    return rows.join(done.dropDuplicates(["archive"]), ["archive", "part"], "left_semi").select(*SITE_COLUMNS)


# ---------------------------------------------------------------- jobs


def parquet_snapshot_overwrite_job(spark: SparkSession, base: str) -> DataFrame:
    """The clean registry written to a fresh snapshot folder and read back."""
    return snapshot_registry(spark, base, f"{run_dir(spark, 'registry-snapshot')}/abr_data")


def materialize_models_job(spark: SparkSession, base: str) -> DataFrame:
    """Staging copies and the mapping stored as catalog tables; their row counts."""
    sites = extract_websites(read_table(spark, base, "warc_records"), read_table(spark, base, "index_lines"))
    websites, _ = load_websites(sites)
    registry = clean_registry(read_table(spark, base, "registry_extract"))
    counts = materialize_models(websites, registry, name_mapping(websites, registry),
                                run_dir(spark, "catalog-tables"))
    return spark.createDataFrame(sorted(counts.items()), "table_name string, n_rows bigint")


def merge_new_crawl_sites_job(spark: SparkSession, base: str) -> DataFrame:
    """Sites of CRAWL-2026-10 upserted by URL into a websites table of the earlier crawls."""
    return merge_new_crawl(spark, base, run_dir(spark, "websites-merge"),
                           ["CRAWL-2026-02", "CRAWL-2026-06"], "CRAWL-2026-10")


def refresh_all_job(spark: SparkSession, base: str) -> DataFrame:
    """The full refresh; returns the mapping it published."""
    result = refresh(spark, base, run_dir(spark, "refresh"))
    return spark.read.parquet(result.mapping_path)


def row_count_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of every output of a full refresh, as written."""
    result = refresh(spark, base, run_dir(spark, "refresh"))
    names = ("sites_extracted", "websites", "website_rejects", "registry_raw", "abr_data", "website_abr_mapping")
    return spark.createDataFrame([(n, result.row_counts[n]) for n in names], "dataset string, n_rows bigint")


def resume_extraction_job(spark: SparkSession, base: str) -> DataFrame:
    """Site extraction stopped after one batch and resumed; equals one full run."""
    state = run_dir(spark, "resume")
    resumable_extract(spark, base, state, stop_after=1)
    return resumable_extract(spark, base, state)
