"""Tables that last from run to run: ids, stops at any write, and changes between runs."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sitereg.plans import mapping, recurring, registry, sites, warehouse
from sitereg.sinks.lasting import LastingTables
from sitereg.sinks.tables import materialize
from sitereg.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    return recurring.refresh_each_crawl(spark, os.path.join(data_dir, "sf0.01"), str(tmp_path_factory.mktemp("lasting")))


def test_runs_keep_ids_and_replace_the_mapping(spark, data_dir, tables):
    """A plain replay in Python: which URLs each crawl adds, with which ids, and whom their titles match."""
    base = os.path.join(data_dir, "sf0.01")
    archives = read_table(spark, base, "crawl_runs").collect()
    found = sorted((r for r in sites.sites_from_tables(spark, base).collect()), key=lambda r: (r.archive, r.record_no))
    stored = {}
    for crawl, _ in recurring.MONTHLY_RUNS:
        prefix = next(r.archive_prefix for r in archives if r.crawl_id == crawl)
        fresh = {}
        for r in found:
            short = all(len((value or "").rstrip(" ")) <= limit for value, limit in ((r.url, 255), (r.company_name, 255), (r.industry, 100)))
            if r.archive.startswith(prefix) and short and r.url not in stored:
                fresh.setdefault(r.url, r.company_name)
        stored |= {url: (len(stored) + i, crawl, fresh[url]) for i, url in enumerate(sorted(fresh, key=str.encode), 1)}
    companies = {}
    for r in registry.clean_registry(read_table(spark, base, "registry_extract"), "companies-2026-03.tsv").collect():
        companies.setdefault(r.company_name, []).append(r.abn)
    expected = [(i, url, crawl, abn, 1.0 if name in companies else 0.8) for url, (i, crawl, name) in stored.items()
                for abn in (companies[name] if name in companies else [None])]
    got = recurring.mapping_with_sites(tables)
    assert rows(got.drop("mapping_id")) == sorted(expected, key=str)
    order = [(r.website_id, r.abn is None, r.abn) for r in got.orderBy("mapping_id").collect()]
    assert order == sorted(order) and got.agg(F.max("mapping_id")).first()[0] == len(order)
    assert len({crawl for _, crawl, _ in stored.values()}) == 3
    # the catalog's names show the same rows
    assert rows(spark.table("site_registry.website_abr_mapping")) == rows(tables.read("website_abr_mapping"))


def test_old_links_with_changes_give_the_new_links(tables):
    links = lambda version: {(r.url, r.abn) for r in tables.read("website_abr_mapping", version).join(
        tables.read("websites", version).where("company_name != ''"), "website_id").where("abn IS NOT NULL").collect()}
    old, new = (tables.latest(crawl) for crawl, _ in recurring.MONTHLY_RUNS[-2:])
    changes = recurring.mapping_changes(tables, old.run, new.run).collect()
    side = lambda change: {(r.url, r.abn) for r in changes if r.change == change}
    assert len(changes) == len(side("added")) + len(side("removed"))
    assert side("removed") <= links(old) and not side("added") & links(old)
    assert links(old) - side("removed") | side("added") == links(new)
    sites_before = {r.url for r in tables.read("websites", old).collect()}
    companies = {v.run: {r.abn for r in tables.read("abr_data", v).collect()} for v in (old, new)}
    for r in changes:
        if r.change == "added":
            cause = "new_site" if r.url not in sites_before else "new_company" if r.abn not in companies[old.run] else "name_changed"
        else:
            cause = "company_gone" if r.abn not in companies[new.run] else "name_changed"
        assert r.cause == cause


class Stopped(Exception):
    pass


def test_a_run_stopped_at_any_write_can_be_repeated(spark, small, tmp_path, monkeypatch):
    """Made-up stops: the n-th write of the second run fails, once before and once after its files are complete."""
    def state(tables):
        return {name: rows(tables.read(name).drop("extracted_at", "updated_at")) for name in tables.latest().tables}

    first, second = recurring.MONTHLY_RUNS[:2]
    whole = recurring.refresh_each_crawl(spark, small, str(tmp_path / "whole"), (first,))
    after_first = state(whole)
    recurring.refresh_each_crawl(spark, small, str(tmp_path / "whole"), (second,))
    expected = state(whole)
    tables = recurring.refresh_each_crawl(spark, small, str(tmp_path / "stopped"), (first,))
    write = DataFrameWriter.parquet
    for stop, complete in ((1, False), (2, True), (3, False), (4, True), (5, False), (5, True)):
        count = iter(range(1, 100))

        def stopping(self, path, *args, **kwargs):
            at = next(count)
            if at != stop or complete:
                write(self, path, *args, **kwargs)
            if at == stop:
                raise Stopped

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(Stopped):
            recurring.refresh_each_crawl(spark, small, str(tmp_path / "stopped"), (second,))
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        # only the record, the last write, makes the run count
        assert state(tables) == (expected if complete and stop == 5 else after_first)
    for _ in range(2):
        recurring.refresh_each_crawl(spark, small, str(tmp_path / "stopped"), (second,))
        assert state(tables) == expected


def test_unfinished_tables_can_t_be_read(spark, tmp_path):
    store = LastingTables(spark, str(tmp_path / "none"))
    run = store.begin("first")
    run.append("t", spark.range(3))
    assert run.read("t").count() == 3 and run.read("other") is None
    with pytest.raises(LookupError):
        store.read("t")
    run.finish()
    later = store.begin("second")
    later.append("t", spark.range(2))
    assert store.read("t").count() == 3
    later.finish()
    assert store.read("t").count() == 5 and store.read("t", store.latest("first")).count() == 3


def test_a_failed_write_leaves_the_named_table(spark):
    materialize(spark.range(3), "kept_numbers")
    materialize(spark.table("kept_numbers").where("id > 0"), "kept_numbers")  # a table may be made from itself
    with pytest.raises(Exception, match="made up"):
        materialize(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id")), "kept_numbers")
    assert rows(spark.table("kept_numbers")) == [(1,), (2,)]
    materialize(spark.range(1).withColumn("more", F.lit("x")), "kept_numbers")
    assert rows(spark.table("kept_numbers")) == [(0, "x")]


def test_full_refresh_publishes_under_names_only_what_passes(spark, small, tmp_path, monkeypatch):
    result = warehouse.refresh(spark, small, str(tmp_path / "good"))
    published = {name: rows(spark.table(name)) for name in warehouse.PUBLISHED}
    websites, companies, expected = mapping.mapping_inputs(spark, small)
    assert published["website_abr_mapping"] == rows(expected)
    assert published["stg_websites"] == published["websites"] and len(published["websites"]) == websites.count()
    assert {name: len(found) for name, found in published.items()} == {name: result.row_counts[name] for name in warehouse.PUBLISHED}
    # a registry in which an ABN is repeated, made up for the test
    clean = warehouse.clean_registry
    monkeypatch.setattr(warehouse, "clean_registry", lambda *a: clean(*a).unionAll(clean(*a).where("abn IS NOT NULL").limit(1)))
    with pytest.raises(warehouse.RefreshFailed):
        warehouse.refresh(spark, small, str(tmp_path / "bad"))
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path / "bad/website_abr_mapping"))
    assert {name: rows(spark.table(name)) for name in warehouse.PUBLISHED} == published
