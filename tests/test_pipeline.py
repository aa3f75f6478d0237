import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sitereg.operators.checks import check_foreign_key, check_max_length, duplicate_values, summarize
from sitereg.plans import mapping, sites, warehouse
from sitereg.sinks.tables import OverlappingPathError, write_parquet
from sitereg.sources.index import lookup_archives, parse_index
from sitereg.sources.tables import read_table
from sitereg.streaming import incremental

SITES = "website_id bigint, url string, company_name string, industry string"
COMPANIES = "abn string, company_name string, business_status string, entity_type string"


def test_mapping_semantics(spark):
    # made-up sites and companies for the test
    site_rows = [(1, "https://a.com.au/", "ACME", None), (2, "https://b.com.au/", "", None),
                 (3, "https://c.com.au/", None, None), (4, "https://d.com.au/", "SHARED", None),
                 (5, "https://e.com.au/", "NOKEY", None), (6, "https://f.com.au/", "acme", None)]
    company_rows = [("111", "ACME", "REGD", "APTY"), ("222", "", "REGD", "APTY"), ("333", "", "REGD", "APTY"),
                    ("444", "SHARED", "REGD", "APTY"), ("445", "SHARED", "DRGD", "APTY"),
                    (None, "NOKEY", "REGD", "APTY")]
    out = mapping.name_mapping(spark.createDataFrame(site_rows, SITES),
                               spark.createDataFrame(company_rows, COMPANIES)).collect()
    got = [(r["mapping_id"], r["website_id"], r["abn"], r["confidence_score"]) for r in
           sorted(out, key=lambda r: r["mapping_id"])]
    assert got == [(1, 1, "111", 1.0), (2, 2, "222", 1.0), (3, 2, "333", 1.0), (4, 3, None, 0.8),
                   (5, 4, "444", 1.0), (6, 4, "445", 1.0), (7, 5, None, 1.0), (8, 6, None, 0.8)]


def test_load_websites_rejects_long_and_repeated_rows(spark):
    rows = [("arc/b", 1, "https://x.com.au/", "X", None), ("arc/a", 9, "https://x.com.au/", "X first", None),
            ("arc/a", 1, "https://y.com.au/", "Y" * 256, None), ("arc/a", 2, "https://z.com.au/", "Z   ", "I" * 101),
            ("arc/a", 3, "https://w.com.au/", "W" + " " * 300, None)]
    df = spark.createDataFrame(rows, "archive string, record_no int, url string, company_name string, "
                                     "industry string")
    accepted, rejects = sites.load_websites(df, as_of=dt.datetime(2026, 4, 1))
    acc = sorted((r["website_id"], r["url"], r["company_name"]) for r in accepted.collect())
    assert acc == [(1, "https://w.com.au/", "W" + " " * 300), (2, "https://x.com.au/", "X first")]
    rej = sorted((r["url"], r["reason"]) for r in rejects.collect())
    assert rej == [("https://x.com.au/", "duplicate_url"), ("https://y.com.au/", "name_too_long"),
                   ("https://z.com.au/", "industry_too_long")]


def test_index_parsing_quarantines_bad_lines(spark):
    # made-up index lines for the test; line 3 is deliberately cut short and line 4 is not an object
    lines = [(1, "C1", '{"url": "https://A.com.au/x", "timestamp": "20260107183752", "status": "200", '
                       '"length": "12", "offset": "x9", "filename": "arc/C1/f1.warc.gz"}'),
             (2, "C1", '{"url": "https://b.com.au/", "filename": null}'),
             (3, "C1", '{"url": "https://c.com.au/", "filename": "arc/C1/f1.warc.gz'),
             (4, "C1", '[1, 2]'),
             (5, "C1", '{"url": "https://x.net/?u=a.com.au", "filename": "arc/C1/f2.warc.gz"}')]
    captures, quarantine = parse_index(spark.createDataFrame(lines, "line_id bigint, crawl string, line string"))
    assert sorted(r["line_id"] for r in quarantine.collect()) == [3, 4]
    first = captures.where("line_id = 1").first()
    assert first["status"] == 200 and first["length"] == 12 and first["offset"] is None
    assert first["captured_at"] == dt.datetime(2026, 1, 7, 18, 37, 52)
    found = {r["filename"]: r["n_captures"] for r in lookup_archives(captures, "C1", "*.com.au", "https://h/")
             .collect()}
    assert found == {"arc/C1/f1.warc.gz": 1}


def test_checks_find_planted_faults(spark):
    df = spark.createDataFrame([(1, "a", "x" * 5), (2, "a", "ok   "), (3, None, None)], "k long, v string, t string")
    assert sorted(tuple(r) for r in duplicate_values(df, ["v"]).collect()) == [("a", 2)]
    long_rows = check_max_length(df, "t", {"t": 4}, "k").collect()
    assert [(r["row_key"], r["length"]) for r in long_rows] == [("1", 5)]
    parent = spark.createDataFrame([("a",)], "v string")
    orphans = check_foreign_key(df.withColumn("v", F.lit("zz")), "v", parent, "v", "rule", "k").collect()
    assert sorted(r["row_key"] for r in orphans) == [1, 2, 3]
    summary = summarize(duplicate_values(df, ["k"])).first()
    assert (summary["failures"], summary["should_warn"], summary["should_error"]) == (0, False, False)


def test_snapshot_refuses_to_overwrite_its_input(spark, small, tmp_path):
    with pytest.raises(OverlappingPathError):
        warehouse.snapshot_registry(spark, small, os.path.join(small, "out"))
    df = spark.createDataFrame([(1,)], "a int")
    assert write_parquet(df, str(tmp_path / "snap"), [str(tmp_path / "input.parquet")]) == 1


def test_streams_are_exactly_once_across_restarts(spark, small, tmp_path):
    extract = read_table(spark, small, "registry_extract")
    src = tmp_path / "extract"
    # split the table over three files that arrive one per micro-batch
    for i in range(3):
        extract.where(F.col("src_row") % 3 == i).coalesce(1).write.parquet(str(src / f"part{i}"))
    files = sorted(str(p) for p in src.rglob("*.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    state = str(tmp_path / "state")
    os.link(files[0], landing / "f0.parquet")
    incremental.stream_registry_upsert(spark, str(landing), state, max_files_per_trigger=1)
    for i, f in enumerate(files[1:], start=1):
        os.link(f, landing / f"f{i}.parquet")
    streamed = incremental.stream_registry_upsert(spark, str(landing), state, max_files_per_trigger=1)
    again = incremental.stream_registry_upsert(spark, str(landing), state, max_files_per_trigger=1)
    from sitereg.plans.registry import monthly_upsert
    batch = monthly_upsert(extract)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert again.count() == batch.count()


def test_resumed_extraction_equals_one_full_run(spark, small, tmp_path):
    state = str(tmp_path / "resume")
    warehouse.resumable_extract(spark, small, state, archives_per_batch=1, stop_after=1)
    resumed = warehouse.resumable_extract(spark, small, state, archives_per_batch=1)
    full = sites.sites_from_tables(spark, small)
    assert resumed.exceptAll(full).count() == 0 and full.exceptAll(resumed).count() == 0
    again = warehouse.resumable_extract(spark, small, state, archives_per_batch=1)
    assert again.count() == full.count()


def test_fetch_windows_drop_late_and_repeated_events(spark):
    # made-up fetch events for the test
    t = dt.datetime(2026, 1, 5, 10, 15)
    rows = [(1, "a", 1, t, t + dt.timedelta(minutes=1), 200, 100),
            (1, "a", 1, t, t + dt.timedelta(minutes=1), 200, 100),
            (2, "b", 1, t + dt.timedelta(minutes=30), t + dt.timedelta(hours=2), None, None),
            (3, "c", 1, t, t + dt.timedelta(hours=25), 200, 999),
            (4, "a", 2, t + dt.timedelta(hours=1), t + dt.timedelta(hours=1, minutes=5), 503, 7)]
    df = spark.createDataFrame(rows, "fetch_id bigint, archive string, attempt int, fetched_at timestamp, "
                                     "logged_at timestamp, http_status int, bytes bigint")
    out = sorted(tuple(r) for r in incremental.fetch_windows(incremental._kept_fetches(df)).collect())
    assert out == [(dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 5, 11), 2, 1, 2, 100),
                   (dt.datetime(2026, 1, 5, 11), dt.datetime(2026, 1, 5, 12), 1, 1, 1, 0)]


def test_streamed_capture_counts_equal_a_batch_count(spark, small, tmp_path):
    records = read_table(spark, small, "warc_records")
    runs = read_table(spark, small, "crawl_runs")
    streamed = incremental.stream_capture_counts(spark, os.path.join(small, "warc_records.parquet"), runs,
                                                 str(tmp_path / "captures"))
    from sitereg.sources.tables import with_crawl
    resp = with_crawl(records.where("rec_type = 'response' AND target_uri IS NOT NULL"), runs)
    batch = (resp.groupBy("crawl", F.to_date("warc_date").alias("day"),
                          F.lower(F.regexp_extract("target_uri", "://([^/?#:]*)", 1)).alias("host"))
             .agg(F.count(F.lit(1)).alias("n_captures"), F.count_distinct("target_uri").alias("n_urls")))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_unique_key_check_finds_repeats(spark):
    from sitereg.plans.quality import unique_key_violations
    websites = spark.createDataFrame([(1, "u1"), (1, "u2"), (2, "u2"), (None, "u3")], "website_id long, url string")
    registry = spark.createDataFrame([("1",), ("1",), (None,), (None,)], "abn string")
    mapping = spark.createDataFrame([(1,), (2,)], "mapping_id long")
    got = sorted(tuple(r) for r in unique_key_violations(websites, registry, mapping).collect())
    assert got == [("abr_data", "abn", "1", 2), ("websites", "url", "u2", 2), ("websites", "website_id", "1", 2)]


def test_blank_titles_can_be_kept_out_of_the_mapping(spark):
    # made-up sites and companies for the test
    site_df = spark.createDataFrame([(1, "u1", "", None), (2, "u2", "ACME", None)], SITES)
    company_df = spark.createDataFrame([("111", "", "REGD", "APTY"), ("222", "ACME", "REGD", "APTY")], COMPANIES)
    strict = {(r["website_id"], r["abn"], r["confidence_score"])
              for r in mapping.name_mapping(site_df, company_df, match_blank=False).collect()}
    assert strict == {(1, None, 0.8), (2, "222", 1.0)}


def test_mapping_with_salted_hot_names_equals_the_plain_mapping(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    accepted = sites.accepted_sites_from_tables(spark, base).checkpoint()
    from sitereg.plans.registry import clean_registry_from_tables
    companies = clean_registry_from_tables(spark, base).checkpoint()
    salted = mapping.name_mapping(accepted, companies, hot_rows=1)
    plain = mapping.name_mapping(accepted, companies, hot_rows=10**12)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_crawl_merge_keeps_ids_and_numbers_new_urls_after_the_maximum(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    runs = read_table(spark, base, "crawl_runs")
    extracted = sites.sites_from_tables(spark, base).checkpoint()
    old, _ = sites.load_websites(warehouse.sites_of_crawls(extracted, runs, ["CRAWL-2026-02", "CRAWL-2026-06"]))
    new, _ = sites.load_websites(warehouse.sites_of_crawls(extracted, runs, ["CRAWL-2026-10"]))
    old_rows = {r["url"]: r for r in old.collect()}
    new_rows = {r["url"]: r for r in new.collect()}
    merged = {r["url"]: r for r in warehouse.merge_new_crawl(spark, base, str(tmp_path / "table"),
                                                             ["CRAWL-2026-02", "CRAWL-2026-06"],
                                                             "CRAWL-2026-10").collect()}
    assert merged.keys() == old_rows.keys() | new_rows.keys()
    top = max(r["website_id"] for r in old_rows.values())
    fresh = sorted(u for u in new_rows if u not in old_rows)
    for i, url in enumerate(fresh, start=1):
        assert merged[url]["website_id"] == top + i
    for url, row in old_rows.items():
        assert merged[url]["website_id"] == row["website_id"]
        source = new_rows.get(url, row)
        assert (merged[url]["company_name"], merged[url]["industry"]) == (source["company_name"], source["industry"])
    assert len({r["website_id"] for r in merged.values()}) == len(merged)
