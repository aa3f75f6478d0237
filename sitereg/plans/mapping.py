"""Link websites to registered companies and report on the links.

The mapping is a left join of sites to companies on the exact company name,
scored 1.0 for a match and 0.8 for none, numbered by (website_id, abn) with
null ABNs last.  Every site appears at least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitereg.functions.columns import url_host
from sitereg.operators.numbering import number_rows
from sitereg.operators.skew import salted_left_join
from sitereg.plans.registry import clean_registry_from_tables
from sitereg.plans.sites import accepted_sites_from_tables, website_table
from sitereg.session import run_dir
from sitereg.sinks.tables import materialize, write_table

MAPPING_COLUMNS = ("mapping_id", "website_id", "abn", "confidence_score")
MATCH_SCORE = 1.0
NO_MATCH_SCORE = 0.8


def number_mapping(pairs: DataFrame) -> DataFrame:
    """Number mapping rows 1..N by website_id, then abn ascending with nulls last."""
    return number_rows(pairs, [F.col("website_id").asc(), F.col("abn").asc_nulls_last()], "mapping_id")


def name_pairs(sites: DataFrame, companies: DataFrame, match_blank: bool = True, hot_rows: int = 100_000,
               site_key: str = "website_id") -> DataFrame:
    """``(<site_key>, abn, confidence_score)``: left join on exact company name; null matches nothing.

    With ``match_blank`` (the default) a blank title ``''`` matches every
    company whose name is blank; without it, blank titles stay unmatched.
    Names held by more than ``hot_rows`` companies are joined in salted
    buckets, so one generic name cannot pile its matches into one task.
    """
    s = sites.select(site_key, F.col("company_name").alias("site_name"))
    c = companies.select("abn", F.col("company_name").alias("reg_name"))
    extra = None if match_blank else F.col("site_name") != F.lit("")
    return scored(salted_left_join(s, c, "site_name", "reg_name", hot_rows=hot_rows, extra_condition=extra), site_key)


def scored(joined: DataFrame, site_key: str = "website_id") -> DataFrame:
    """The pairs of a left join of ``site_name`` with ``reg_name``, with their score."""
    return joined.select(
        site_key, "abn",
        F.when(F.col("site_name") == F.col("reg_name"), F.lit(MATCH_SCORE))
        .otherwise(F.lit(NO_MATCH_SCORE)).cast("double").alias("confidence_score"))


def name_mapping(sites: DataFrame, companies: DataFrame, match_blank: bool = True,
                 hot_rows: int = 100_000) -> DataFrame:
    """The pairs by exact name as a numbered mapping table."""
    return number_mapping(name_pairs(sites, companies, match_blank, hot_rows)).select(*MAPPING_COLUMNS)


def site_company_profile(mapping: DataFrame, sites: DataFrame, companies: DataFrame) -> DataFrame:
    """Matched (1.0), keyed links of named sites with the company's details."""
    linked = mapping.where((F.col("confidence_score") == MATCH_SCORE) & F.col("abn").isNotNull())
    named = sites.where(F.col("company_name") != "").select("website_id", "url", "company_name", "industry")
    return (linked.select("website_id", "abn").join(named, "website_id")
            .join(companies.select("abn", "business_status", "entity_type"), "abn")
            .select("website_id", "url", "company_name", "industry", "abn", "business_status", "entity_type"))


def ambiguous_matches(mapping: DataFrame, sites: DataFrame) -> DataFrame:
    """Sites the mapping links (at 1.0) to two or more companies."""
    counts = (mapping.where(F.col("confidence_score") == MATCH_SCORE)
              .groupBy("website_id").agg(F.count(F.lit(1)).alias("n_matches"))
              .where(F.col("n_matches") >= 2))
    return counts.join(sites.select("website_id", "url", "company_name"), "website_id").select(
        "website_id", "url", "company_name", "n_matches", (F.col("company_name") == "").alias("blank"))


def unmatched(mapping: DataFrame, sites: DataFrame) -> DataFrame:
    return (mapping.where(F.col("confidence_score") == NO_MATCH_SCORE).select("website_id")
            .join(sites.select("website_id", "url", "company_name", "industry"), "website_id"))


def score_counts(mapping: DataFrame, sites: DataFrame) -> DataFrame:
    blank = sites.select("website_id", (F.col("company_name") == "").alias("_blank"))
    return (mapping.join(blank, "website_id", "left")
            .groupBy("confidence_score")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("website_id").alias("n_sites"),
                 F.count_distinct("abn").alias("n_companies"),
                 F.count(F.when(F.col("_blank"), F.lit(1))).alias("blank_rows")))


def _status(c: str = "business_status"):
    return F.upper(F.trim(F.col(c)))


def active_company_sites(profile: DataFrame) -> DataFrame:
    return (profile.withColumn("business_status", _status())
            .groupBy("business_status", "entity_type")
            .agg(F.count_distinct("website_id").alias("n_sites"), F.count_distinct("abn").alias("n_companies")))


def deregistered_company_sites(profile: DataFrame) -> DataFrame:
    return (profile.where(_status() != F.lit("REGD"))
            .select("website_id", "abn", "url", "company_name", "business_status"))


def host_company_links(profile: DataFrame) -> DataFrame:
    """Per host: pages, companies and the company most of its pages link to."""
    per = profile.select(url_host("url").alias("host"), "website_id", "abn")
    pages_per_abn = per.groupBy("host", "abn").agg(F.count_distinct("website_id").alias("_pages"))
    # top company: most pages, ties to the smallest abn
    best = (pages_per_abn.groupBy("host")
            .agg(F.min(F.struct(F.negative("_pages").alias("_neg"), F.col("abn"))).alias("_b"))
            .select("host", F.col("_b.abn").alias("top_abn"), F.negative("_b._neg").alias("top_pages")))
    totals = per.groupBy("host").agg(F.count_distinct("website_id").alias("n_pages"),
                                     F.count_distinct("abn").alias("n_companies"))
    return totals.join(best, "host").select("host", "n_pages", "n_companies", "top_abn",
                                            F.col("top_pages").cast("bigint"))


def sampled_audit(mapping: DataFrame, sites: DataFrame, per_score: int = 20, seed: int = 7) -> DataFrame:
    """A repeatable uniform sample of ``per_score`` rows per confidence score.

    Each row gets a hash of (seed, mapping_id) as its random key; the rows
    with the smallest keys per score are the sample.  Spark keeps only the
    top ``per_score`` per score on each partition before the shuffle.
    """
    keyed = mapping.withColumn("_r", F.xxhash64(F.lit(seed), F.col("mapping_id")))
    w = Window.partitionBy("confidence_score").orderBy("_r", "mapping_id")
    picked = keyed.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= per_score)
    return (picked.join(sites.select("website_id", "url"), "website_id", "left")
            .select("mapping_id", "website_id", "abn", "confidence_score", "url"))


# ---------------------------------------------------------------- jobs


def mapping_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted sites, clean registry, mapping) built from the raw tables."""
    sites = accepted_sites_from_tables(spark, base)
    companies = clean_registry_from_tables(spark, base)
    return sites, companies, name_mapping(sites, companies)


def website_registry_mapping_job(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: every site linked to companies of the same exact name, scored and numbered.

    Builds the staging copies stg_websites and stg_abr, then stores the
    mapping as the catalog table website_abr_mapping (replacing any earlier one) and
    returns it as written.
    """
    out = run_dir(spark, "mapping")
    sites = accepted_sites_from_tables(spark, base)
    stg_websites = write_table(website_table(sites), out, "stg_websites")
    stg_abr = write_table(clean_registry_from_tables(spark, base), out, "stg_abr")
    target = f"{out}/website_abr_mapping"
    materialize(name_mapping(stg_websites, stg_abr), "website_abr_mapping", target)
    return spark.read.parquet(target)


def profile_from_tables(spark: SparkSession, base: str) -> DataFrame:
    sites, companies, mapping = mapping_inputs(spark, base)
    return site_company_profile(mapping, sites, companies)


def site_company_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Each matched site with the registered company's details."""
    return profile_from_tables(spark, base)


def ambiguous_site_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """Sites the name mapping links to more than one company."""
    sites, _, mapping = mapping_inputs(spark, base)
    return ambiguous_matches(mapping, sites)


def unmatched_sites_job(spark: SparkSession, base: str) -> DataFrame:
    """Sites the name mapping could not link to any company."""
    sites, _, mapping = mapping_inputs(spark, base)
    return unmatched(mapping, sites)


def match_score_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Mapping rows, sites and companies per confidence score, with rows from blank names."""
    sites, _, mapping = mapping_inputs(spark, base)
    return score_counts(mapping, sites)


def active_company_sites_job(spark: SparkSession, base: str) -> DataFrame:
    """Linked sites and companies per company status and type."""
    return active_company_sites(profile_from_tables(spark, base))


def deregistered_company_sites_job(spark: SparkSession, base: str) -> DataFrame:
    """Sites linked to companies that are no longer registered."""
    return deregistered_company_sites(profile_from_tables(spark, base))


def host_company_links_job(spark: SparkSession, base: str) -> DataFrame:
    """Per host: linked pages, companies and the company most of its pages point to."""
    return host_company_links(profile_from_tables(spark, base))


def sampled_match_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """A repeatable random sample of 20 mapping rows per score, for manual review."""
    sites, _, mapping = mapping_inputs(spark, base)
    return sampled_audit(mapping, sites)
