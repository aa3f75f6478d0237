import re

import pytest

from sitereg.plans.backfill import MonthlyMappings, mapping_backfill_job
from sitereg.plans.mapping import name_mapping
from sitereg.plans.registry import clean_registry
from sitereg.plans.sites import accepted_sites_from_tables
from sitereg.sources.tables import read_table

SITES = "website_id bigint, company_name string"
EXTRACT = "src_row bigint, source_file string, abn string, company_name string, status string, company_type string"


def companies(source_file, *rows):
    return [(n, source_file, abn, name, "REGD", "APTY") for n, (abn, name) in enumerate(rows)]


def links(mappings):
    found = {}
    for r in mappings.read().orderBy("source_file", "mapping_id").collect():
        found.setdefault(r.source_file, []).append((r.mapping_id, r.website_id, r.abn, r.confidence_score))
    return found


@pytest.mark.parametrize("hot_rows", [1, 100_000])
def test_a_corrected_month_changes_only_its_own_rows(spark, tmp_path, hot_rows):
    # made-up sites and register rows for the test
    mappings = MonthlyMappings(spark, f"file:{tmp_path}", f"test_backfill_{hot_rows}", hot_rows)
    mappings.stage(spark.createDataFrame([(1, "MILL"), (2, "BREAD"), (3, ""), (4, "MILL"), (5, None)], SITES), buckets=3)
    january = companies("01.tsv", ("1", "MILL"), ("2", "MILL"), ("3", ""), (None, None))
    february = companies("02.tsv", ("1", "MILL"), ("2", "BREAD"))
    for rows, name in ((january, "01.tsv"), (february, "02.tsv")):
        mappings.refresh(spark.createDataFrame(rows, EXTRACT), name)
    first = [(1, 1, "1", 1.0), (2, 1, "2", 1.0), (3, 2, None, 0.8), (4, 3, "3", 1.0), (5, 3, None, 1.0), (6, 4, "1", 1.0), (7, 4, "2", 1.0), (8, 5, None, 0.8)]
    second = [(1, 1, "1", 1.0), (2, 2, "2", 1.0), (3, 3, None, 0.8), (4, 4, "1", 1.0), (5, 5, None, 0.8)]
    assert links(mappings) == {"01.tsv": first, "02.tsv": second}
    corrected = companies("02.tsv", ("2", "BREAD"))
    mappings.refresh(spark.createDataFrame(january + corrected, EXTRACT), "02.tsv")
    assert links(mappings) == {"01.tsv": first, "02.tsv": [(1, 1, None, 0.8), (2, 2, "2", 1.0), (3, 3, None, 0.8), (4, 4, None, 0.8), (5, 5, None, 0.8)]}


def test_months_are_joined_without_a_shuffle(spark, tmp_path):
    mappings = MonthlyMappings(spark, f"file:{tmp_path}", "test_backfill_plan")
    mappings.stage(spark.createDataFrame([(1, "MILL")], SITES), buckets=3)
    mappings.refresh(spark.createDataFrame(companies("01.tsv", ("1", "MILL")), EXTRACT), "01.tsv")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mappings.pairs("01.tsv")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and not re.search("Exchange", plan)


def test_each_month_equals_a_mapping_of_its_own(spark, small):
    found = mapping_backfill_job(spark, small).cache()
    extract, sites = read_table(spark, small, "registry_extract"), accepted_sites_from_tables(spark, small).cache()
    months = [r.source_file for r in extract.select("source_file").distinct().collect()]
    assert len(months) == 3
    for month in months:
        expected = name_mapping(sites, clean_registry(extract, month)).collect()
        assert sorted(map(str, found.where(found.source_file == month).drop("source_file").collect())) == sorted(map(str, expected))
