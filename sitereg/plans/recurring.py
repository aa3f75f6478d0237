"""The monthly run on lasting tables, and what it changed.

Each crawl adds its new sites to the one ``websites`` table, whose ids never
change; the registry and the mapping are replaced.  The tables change together
when a run is finished (``sinks/lasting.py``), and the versions of earlier runs
stay, so that two mappings can be compared link by link.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.plans.mapping import name_mapping
from sitereg.plans.quality import unique_abn_violations
from sitereg.plans.registry import clean_registry
from sitereg.plans.sites import extract_websites, load_websites, website_table
from sitereg.plans.warehouse import RefreshFailed
from sitereg.session import run_dir
from sitereg.sinks.lasting import LastingTables
from sitereg.sources.tables import read_table

log = logging.getLogger(__name__)

#: Each crawl with the register extract that was the newest after it.
MONTHLY_RUNS = (("CRAWL-2026-02", "companies-2026-01.tsv"), ("CRAWL-2026-06", "companies-2026-02.tsv"),
                ("CRAWL-2026-10", "companies-2026-03.tsv"))
#: The catalog database that names the lasting tables.
DATABASE = "site_registry"


def records_of_crawl(records: DataFrame, crawl_runs: DataFrame, crawl: str) -> DataFrame:
    """The records of one crawl's archives, by a prefix that the Parquet scan can use."""
    run = crawl_runs.where(F.col("crawl_id") == crawl).first()
    if run is None:
        raise LookupError(f"unknown crawl {crawl!r}")
    return records.where(F.col("archive").startswith(run.archive_prefix))


def refresh_crawl(tables: LastingTables, crawl: str, records: DataFrame, index_lines: DataFrame, extract: DataFrame,
                  source_file: str, as_of: dt.datetime | None = None) -> None:
    """One run: add the crawl's new sites, replace the registry and the mapping, then let all count at once.

    URLs that are stored already are rejected as ``duplicate_url`` and keep
    their row; new ones get the ids after the largest, in URL order.  Without
    sites or companies, or with a repeated ABN, ``RefreshFailed`` is raised
    and all tables stay as they were.  A run that was stopped, and the latest
    finished one, can be started again.
    """
    run = tables.begin(crawl)
    accepted, rejects = load_websites(extract_websites(records, index_lines), as_of, run.read("websites"))
    websites = run.append("websites", website_table(accepted).withColumn("loaded_in", F.lit(crawl)))
    run.append("website_rejects", rejects.withColumn("loaded_in", F.lit(crawl)))
    registry = run.replace("abr_data", clean_registry(extract, source_file, as_of))
    if websites.isEmpty() or registry.isEmpty():
        raise RefreshFailed("the clean registry or the websites table is empty")
    if not unique_abn_violations(registry).isEmpty():
        raise RefreshFailed("an ABN is repeated in the clean registry")
    run.replace("website_abr_mapping", name_mapping(websites, registry))
    run.finish()
    log.info("run %d, %s: tables %s", run.number, crawl, sorted(run.tables))


def refresh_each_crawl(spark: SparkSession, base: str, folder: str,
                       runs: tuple[tuple[str, str], ...] = MONTHLY_RUNS) -> LastingTables:
    """The monthly runs in order, on the tables in ``folder``."""
    tables = LastingTables(spark, folder, DATABASE)
    records, crawls = read_table(spark, base, "warc_records"), read_table(spark, base, "crawl_runs")
    for crawl, source_file in runs:
        refresh_crawl(tables, crawl, records_of_crawl(records, crawls, crawl), read_table(spark, base, "index_lines"),
                      read_table(spark, base, "registry_extract"), source_file)
    return tables


def mapping_with_sites(tables: LastingTables) -> DataFrame:
    """The newest mapping with each site's URL and the crawl that added it."""
    sites = tables.read("websites").select("website_id", "url", "loaded_in")
    return tables.read("website_abr_mapping").join(sites, "website_id").select(
        "mapping_id", "website_id", "url", "loaded_in", "abn", "confidence_score")


def _links(tables: LastingTables, version) -> DataFrame:
    """A version's links of named sites to companies with an ABN.  Sites keep their id, so it stands for the URL."""
    sites = tables.read("websites", version).where(F.col("company_name") != "").select("website_id")
    return tables.read("website_abr_mapping", version).where(F.col("abn").isNotNull()).select("website_id", "abn").join(sites, "website_id")


def mapping_changes(tables: LastingTables, old_run: str, new_run: str) -> DataFrame:
    """``(url, abn, change, cause, company_name)``: links that only one of two runs' mappings has.

    An added link comes from a ``new_site``, else a ``new_company``; a removed
    one from a ``company_gone``; all others from a changed name.
    """
    old, new = tables.latest(old_run), tables.latest(new_run)
    if old is None or new is None:
        raise LookupError(f"{old_run!r} or {new_run!r} has not finished")
    sides = _links(tables, old).withColumn("in_old", F.lit(True)).join(
        _links(tables, new).withColumn("in_new", F.lit(True)), ["website_id", "abn"], "full_outer")
    changed = sides.where(F.col("in_old").isNull() | F.col("in_new").isNull())
    before = tables.read("websites", old).select("website_id", F.lit(True).alias("known_site"))
    companies = lambda version, name: tables.read("abr_data", version).where(F.col("abn").isNotNull()).select("abn", F.lit(True).alias(name))
    added = F.col("in_new").isNotNull()
    cause = (F.when(added & F.col("known_site").isNull(), "new_site").when(added & F.col("company_before").isNull(), "new_company")
             .when(~added & F.col("company_after").isNull(), "company_gone").otherwise("name_changed"))
    return (changed.join(before, "website_id", "left").join(companies(old, "company_before"), "abn", "left")
            .join(companies(new, "company_after"), "abn", "left").join(tables.read("websites", new).select("website_id", "url", "company_name"), "website_id")
            .select("url", "abn", F.when(added, "added").otherwise("removed").alias("change"), cause.alias("cause"), "company_name"))


# ---------------------------------------------------------------- jobs


def recurring_refresh_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The mapping after one run per crawl.  Give the ``folder`` of lasting tables to go on with them."""
    return mapping_with_sites(refresh_each_crawl(spark, base, folder or run_dir(spark, "lasting-tables")))


def mapping_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Links that the latest monthly run added to the mapping or removed from it, with the cause, for review."""
    tables = refresh_each_crawl(spark, base, run_dir(spark, "lasting-tables"))
    return mapping_changes(tables, MONTHLY_RUNS[-2][0], MONTHLY_RUNS[-1][0])
