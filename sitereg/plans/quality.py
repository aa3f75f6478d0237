"""Data checks over the warehouse tables and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.functions.columns import abn_without_spaces
from sitereg.operators.checks import (check_foreign_key, check_max_length, check_not_null,
                                      duplicate_values, summarize)
from sitereg.plans.mapping import name_mapping
from sitereg.plans.registry import clean_registry, duplicate_raw_abns
from sitereg.plans.sites import load_websites, sites_from_tables, website_table
from sitereg.session import run_dir
from sitereg.sinks.tables import write_table
from sitereg.sources.tables import read_table

# Column limits of the warehouse tables, in characters.
WEBSITE_LIMITS = {"url": 255, "company_name": 255, "industry": 100}
REGISTRY_LIMITS = {"abn": 11, "company_name": 255, "business_status": 50, "entity_type": 50, "postcode": 4}


def unique_abn_violations(staged: DataFrame) -> DataFrame:
    """ABN values on more than one staged registry row (null counts as one value)."""
    return duplicate_values(staged, ["abn"]).select("abn")


def unique_abn_test(staged: DataFrame) -> DataFrame:
    return summarize(unique_abn_violations(staged))


def not_null_violations(websites: DataFrame, registry: DataFrame, mapping: DataFrame) -> DataFrame:
    return (check_not_null(websites, "websites", ["website_id", "url"], "website_id")
            .unionByName(check_not_null(registry, "abr_data", ["abn", "company_name"], "abn"))
            .unionByName(check_not_null(mapping, "website_abr_mapping", ["mapping_id"], "mapping_id")))


def unique_key_violations(websites: DataFrame, registry: DataFrame, mapping: DataFrame) -> DataFrame:
    """Non-null key and URL values held by more than one row: (table_name, column_name, value, n_rows)."""
    def dupes(df: DataFrame, table: str, column: str) -> DataFrame:
        return duplicate_values(df.select(F.col(column).cast("string").alias("value")), ["value"],
                                skip_nulls=True).select(F.lit(table).alias("table_name"),
                                                        F.lit(column).alias("column_name"), "value", "n_rows")

    return (dupes(websites, "websites", "website_id").unionByName(dupes(websites, "websites", "url"))
            .unionByName(dupes(registry, "abr_data", "abn"))
            .unionByName(dupes(mapping, "website_abr_mapping", "mapping_id")))


def unique_pair_violations(mapping: DataFrame) -> DataFrame:
    return duplicate_values(mapping, ["website_id", "abn"], skip_nulls=True)


def foreign_key_violations(mapping: DataFrame, websites: DataFrame, registry: DataFrame,
                           reviews: DataFrame, extract: DataFrame, records: DataFrame) -> DataFrame:
    return (check_foreign_key(mapping, "website_id", websites, "website_id", "mapping_website", "mapping_id")
            .unionByName(check_foreign_key(mapping, "abn", registry, "abn", "mapping_abn", "mapping_id"))
            .unionByName(_review_abn(reviews, extract))
            .unionByName(check_foreign_key(reviews, "url", records, "target_uri", "review_url", "review_id")))


def _review_abn(reviews: DataFrame, extract: DataFrame) -> DataFrame:
    keys = extract.select(abn_without_spaces("abn").alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    probe = reviews.select("review_id", "abn", abn_without_spaces("abn").alias("_fk"))
    return probe.join(keys, "_fk", "left_anti").select(
        F.lit("review_abn").alias("rule"), F.col("review_id").cast("bigint").alias("row_key"),
        F.col("abn").alias("value"))


def max_length_violations(sites: DataFrame, registry: DataFrame) -> DataFrame:
    site_key = F.concat_ws("#", F.col("archive"), F.col("record_no").cast("string"))
    return (check_max_length(sites, "websites", WEBSITE_LIMITS, site_key)
            .unionByName(check_max_length(registry, "abr_data", REGISTRY_LIMITS, "abn")))


class Warehouse:
    """The tables one refresh builds from the raw inputs, built lazily once each."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, object] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def sites(self) -> DataFrame:
        # page decoding is the costly step and several checks read the sites: decode once
        return self._get("sites", lambda: sites_from_tables(self.spark, self.base).checkpoint(eager=True))

    @property
    def loaded(self) -> tuple[DataFrame, DataFrame]:
        return self._get("loaded", lambda: load_websites(self.sites))

    @property
    def websites(self) -> DataFrame:
        return self.loaded[0]

    @property
    def rejects(self) -> DataFrame:
        return self.loaded[1]

    @property
    def registry(self) -> DataFrame:
        return self._get("registry", lambda: clean_registry(self.table("registry_extract")))

    @property
    def mapping(self) -> DataFrame:
        return self._get("mapping", lambda: name_mapping(self.websites, self.registry))


def all_checks(w: Warehouse) -> dict[str, DataFrame]:
    """Every data check's violation rows, by check name."""
    return {
        "unique_abn_test": unique_abn_violations(w.registry),
        "check_not_null": not_null_violations(website_table(w.websites), w.registry, w.mapping),
        "check_unique_pair": unique_pair_violations(w.mapping),
        "check_foreign_keys": foreign_key_violations(w.mapping, w.websites, w.registry, w.table("match_reviews"),
                                                     w.table("registry_extract"), w.table("warc_records")),
        "check_max_length": max_length_violations(w.sites, w.registry),
        "duplicate_raw_abns": duplicate_raw_abns(w.table("registry_extract")),
    }


def quality_summary(w: Warehouse) -> DataFrame:
    """One row per check with its failure count and warn/error flags."""
    parts = []
    for name, violations in all_checks(w).items():
        parts.append(summarize(violations).select(F.lit(name).alias("check_name"), "failures",
                                                   "should_warn", "should_error"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def unique_abn_test_job(spark: SparkSession, base: str) -> DataFrame:
    """The one-row ABN uniqueness summary; the offending ABN values are written as a side table."""
    staged = Warehouse(spark, base).registry
    write_table(unique_abn_violations(staged), run_dir(spark, "unique-abn"), "unique_abn_failures")
    return unique_abn_test(staged)


def check_not_null_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking the not-null rules of the websites, registry and mapping tables."""
    w = Warehouse(spark, base)
    return not_null_violations(website_table(w.websites), w.registry, w.mapping)


def check_unique_job(spark: SparkSession, base: str) -> DataFrame:
    """Keys and site URLs that repeat in the websites, registry and mapping tables."""
    w = Warehouse(spark, base)
    return unique_key_violations(w.websites, w.registry, w.mapping)


def check_unique_pair_job(spark: SparkSession, base: str) -> DataFrame:
    """(website_id, abn) pairs occurring more than once in the mapping."""
    return unique_pair_violations(Warehouse(spark, base).mapping)


def check_foreign_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """Mapping and review rows pointing at sites, companies or pages that do not exist."""
    return all_checks(Warehouse(spark, base))["check_foreign_keys"]


def check_max_length_job(spark: SparkSession, base: str) -> DataFrame:
    """Text values longer than the warehouse column limits."""
    w = Warehouse(spark, base)
    return max_length_violations(w.sites, w.registry)


def data_quality_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per data check with its failure count and warn/error flags."""
    return quality_summary(Warehouse(spark, base))

