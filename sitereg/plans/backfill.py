"""The mapping for every monthly register extract, so that one can see which links held when.

Sites and companies are stored once, bucketed by company name; each month's
join then needs no shuffle.  The mappings are stored by month, and a month
whose extract is new or corrected is written anew without the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.plans.mapping import name_pairs, number_mapping, scored
from sitereg.plans.registry import clean_registry
from sitereg.plans.sites import accepted_sites_from_tables
from sitereg.session import run_dir
from sitereg.sinks.tables import replace_partitions, store_bucketed
from sitereg.sources.tables import read_table

MONTHLY_COLUMNS = "mapping_id bigint, website_id bigint, abn string, confidence_score double, source_file string"


class MonthlyMappings:
    """Mappings by register extract, in ``folder``; ``name`` starts the names of the two staging tables in the catalog."""

    def __init__(self, spark: SparkSession, folder: str, name: str = "backfill", hot_rows: int = 100_000):
        self.spark, self.folder, self.hot_rows = spark, folder.rstrip("/"), hot_rows
        self.sites, self.companies = f"{name}_sites", f"{name}_companies"

    def stage(self, sites: DataFrame, buckets: int | None = None) -> None:
        """Store the sites (website_id, company_name), and an empty table for the companies of each month."""
        store_bucketed(sites.select("website_id", "company_name"), self.sites, "company_name", f"{self.folder}/sites", buckets)
        store_bucketed(self.spark.createDataFrame([], "abn string, company_name string, source_file string"), self.companies,
                       "company_name", f"{self.folder}/companies", buckets, partition_by="source_file")

    def pairs(self, source_file: str) -> DataFrame:
        """One month's links with their scores.

        Names that more than ``hot_rows`` sites or companies bear would each
        fill one bucket, so they are joined apart, spread over many tasks.
        """
        sites = self.spark.table(self.sites)
        companies = self.spark.table(self.companies).where(F.col("source_file") == source_file).select("abn", "company_name")
        # at most rows / hot_rows names, so the list is small enough to broadcast
        common = [side.groupBy("company_name").count().where(F.col("count") > self.hot_rows).select("company_name") for side in (sites, companies)]
        common = common[0].union(common[1]).where(F.col("company_name").isNotNull()).distinct().checkpoint(eager=True)
        apart = None
        if not common.isEmpty():
            names = F.broadcast(common)
            apart = name_pairs(sites.join(names, "company_name", "left_semi"), companies.join(names, "company_name", "left_semi"),
                               hot_rows=self.hot_rows)
            sites, companies = (side.join(names, "company_name", "left_anti") for side in (sites, companies))
        found = scored(sites.withColumnRenamed("company_name", "site_name").join(
            companies.withColumnRenamed("company_name", "reg_name"), F.col("site_name") == F.col("reg_name"), "left"))
        return found if apart is None else found.unionByName(apart)

    def refresh(self, extract: DataFrame, source_file: str) -> None:
        """Write one month's companies and mapping, or write them anew; a stopped run can be repeated."""
        month = clean_registry(extract, source_file).withColumn("source_file", F.lit(source_file))
        replace_partitions(month, self.companies, "company_name")
        mapping = number_mapping(self.pairs(source_file)).withColumn("source_file", F.lit(source_file))
        mapping.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(f"{self.folder}/mappings")

    def read(self) -> DataFrame:
        """All months' mappings; a filter on ``source_file`` reads only that month's files."""
        return self.spark.read.schema(MONTHLY_COLUMNS).parquet(f"{self.folder}/mappings").select(
            "source_file", "mapping_id", "website_id", "abn", "confidence_score")


def mapping_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """The mapping as each monthly register extract gives it, numbered by month."""
    extract = read_table(spark, base, "registry_extract")
    mappings = MonthlyMappings(spark, run_dir(spark, "monthly-mappings"))
    mappings.stage(accepted_sites_from_tables(spark, base))
    # one name per monthly extract
    for row in extract.select("source_file").distinct().orderBy("source_file").collect():
        mappings.refresh(extract, row.source_file)
    return mappings.read()
