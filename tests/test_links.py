"""Values of the link jobs over small made-up tables, and the tables that jobs leave behind."""
from sitereg.plans.mapping import website_registry_mapping_job
from sitereg.plans.registry import clean_registry_job
from sitereg.plans.sites import extract_websites_job


def test_sites_are_appended_and_other_tables_replaced(spark, small):
    rows = extract_websites_job(spark, small).count()
    before = spark.table("websites").count()
    extract_websites_job(spark, small)
    assert spark.table("websites").count() == before + rows
    for job, table in ((clean_registry_job, "abr_data"), (website_registry_mapping_job, "website_abr_mapping")):
        first = job(spark, small)
        again = job(spark, small)
        assert spark.table(table).count() == again.count() == first.count() > 0
