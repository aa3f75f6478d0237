"""Which company a page stood for when it was captured, and which company owns a site's host.

``companies_at_capture`` looks up titles among the names that companies bore
on the day of the capture.  ``site_owners`` lets all pages of a host vote, so
that a directory, whose pages point to many companies, is owned by none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.functions.columns import abn_checksum_ok, abn_digits, url_host
from sitereg.operators.skew import salted_left_join
from sitereg.plans.links import ABN_MENTION, former_name_links, normalized_pairs
from sitereg.plans.registry import clean_registry, former_names, name_history
from sitereg.plans.sites import extract_site_pages, load_websites
from sitereg.sources.tables import read_table


def join_at_date(events: DataFrame, versions: DataFrame, key: str, day: str, hot_rows: int = 100_000) -> DataFrame:
    """Each event with every version of the same ``key`` that holds on its ``day``.

    ``versions`` have ``valid_from`` (included) and ``valid_to`` (excluded; null:
    no end), and no column name in common with ``events`` but the key.  Both
    sides meet by key and month, so an event is compared only with versions that
    hold in its month, and a key with more than ``hot_rows`` of them in a month
    is joined in several tasks.
    """
    month = lambda column: F.trunc(column, "month")
    span = events.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    # a version is repeated for the months that have events, however long it holds
    begins, ends = F.greatest("valid_from", first), F.least(F.date_sub("valid_to", 1), last)
    held = versions.where((begins <= ends) & F.col(key).isNotNull()).select(
        F.explode(F.sequence(month(begins), month(ends), F.expr("interval 1 month"))).alias("_month"), "*")
    held = held.select(F.struct(F.col(key), F.col("_month").alias("month")).alias("_version_key"), *[c for c in versions.columns if c != key])
    keyed = events.where(F.col(key).isNotNull() & F.col(day).isNotNull()) \
        .withColumn("_event_key", F.struct(F.col(key), month(F.col(day)).alias("month")))
    found = salted_left_join(keyed, held, "_event_key", "_version_key", hot_rows=hot_rows)
    return found.where((F.col("valid_from") <= F.col(day)) & (F.col("valid_to").isNull() | (F.col(day) < F.col("valid_to")))) \
        .drop("_event_key", "_version_key")


def companies_at_capture(records: DataFrame, index_lines: DataFrame, extract: DataFrame) -> DataFrame:
    """Each captured page with the companies that bore its title's name on that day, and what became of them.

    A page without a title, or whose title no company bore then, gives no row;
    a name that several companies bore gives one row for each.
    """
    pages = extract_site_pages(records, index_lines, keep=("warc_date",))
    captures = pages.where(F.col("company_name") != "").select(
        "record_id", "url", F.date_from_unix_date(F.floor(F.unix_seconds("warc_date") / 86400).cast("int")).alias("captured_on"),
        "company_name").checkpoint(eager=True)
    history = name_history(extract).checkpoint(eager=True)
    versions = history.select("company_name", "abn", F.col("status").alias("status_then"), "valid_from", "valid_to")
    now = history.where("is_current").select("abn", F.col("company_name").alias("name_now"), F.col("status").alias("status_now"))
    return join_at_date(captures, versions, "company_name", "captured_on").join(now, "abn", "left").select(
        "record_id", "url", "captured_on", "company_name", "abn", "status_then", "name_now", "status_now")


def site_companies(pages: DataFrame, sites: DataFrame, companies: DataFrame, formers: DataFrame) -> DataFrame:
    """Distinct ``(website_id, company)``: the site's page shows the ABN, or its title is the company's name, however spelt, or a former one.

    ``company`` is the ABN without spaces.  ``pages`` hold the ABN ``mentions``
    of every site's page.
    """
    shown = pages.select("archive", "record_no", F.explode("mentions").alias("mention")) \
        .select("archive", "record_no", abn_digits("mention").alias("company")).where(abn_checksum_ok("company"))
    registered = companies.select(abn_digits("abn").alias("company")).where(F.col("company").isNotNull())
    on_page = sites.select("website_id", "archive", "record_no").join(shown, ["archive", "record_no"]) \
        .select("website_id", "company").join(registered, "company", "left_semi")
    by_name = normalized_pairs(sites, companies).unionByName(former_name_links(sites, formers), allowMissingColumns=True)
    return on_page.select("website_id", "company").unionAll(by_name.select("website_id", abn_digits("abn"))) \
        .where(F.col("company").isNotNull()).distinct()


def site_owners(sites: DataFrame, pointers: DataFrame) -> DataFrame:
    """Each site with the owner of its host, from ``pointers(website_id, company)``.

    The host's sites that point to any company vote, each for all companies
    that it points to.  The owner is the one with most votes, if these are more
    than half of the voters and no other company has as many.
    """
    url = F.col("url")
    host = url_host(F.when(url.contains("://"), url).otherwise(F.concat(F.lit("://"), url)), strip_userinfo=True)
    hosted = sites.select("website_id", "url", host.alias("host")).checkpoint(eager=True)
    votes = pointers.join(hosted.select("website_id", "host"), "website_id").checkpoint(eager=True)
    # counted per company first, so that a host with very many pages is not one task's work
    counts = votes.groupBy("host", "company").agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("host").agg(F.max(F.struct("n", "company")).alias("last"),
                                      F.min(F.struct(F.negative("n").alias("n"), F.col("company"))).alias("first"))
    voters = votes.select("host", "website_id").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_voters"))
    owned = (F.col("last.company") == F.col("first.company")) & (F.col("last.n") * 2 > F.col("n_voters"))
    hosts = voters.join(most, "host").select("host", "n_voters", F.when(owned, F.col("last.company")).alias("owner_abn"),
                                             F.when(owned, F.col("last.n")).otherwise(0).alias("n_for"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return hosted.join(hosts, "host", "left").select("website_id", "url", "host", "owner_abn", none("n_voters"), none("n_for"))


# ---------------------------------------------------------------- jobs


def company_at_capture_job(spark: SparkSession, base: str) -> DataFrame:
    """Captured pages with the company that bore the title's name that day, its status then and now."""
    return companies_at_capture(*(read_table(spark, base, name) for name in ("warc_records", "index_lines", "registry_extract")))


def site_owners_job(spark: SparkSession, base: str) -> DataFrame:
    """Every site with the company that owns its host, from the ABNs and names on all the host's pages."""
    extract = read_table(spark, base, "registry_extract")
    pages = extract_site_pages(read_table(spark, base, "warc_records"), read_table(spark, base, "index_lines"),
                               find=ABN_MENTION).checkpoint(eager=True)
    sites, _ = load_websites(pages)
    sites = sites.checkpoint(eager=True)
    return site_owners(sites, site_companies(pages, sites, clean_registry(extract), former_names(extract)))
