"""Odd pages, later register files and stopped runs."""

import json

from pyspark.sql import functions as F

from sitereg.functions.columns import abn_check, text_length
from sitereg.functions.html import title_and_industry
from sitereg.operators.components import connected_components
from sitereg.plans.registry import clean_registry, newest_extract
from sitereg.plans.sites import extract_websites
from sitereg.plans.warehouse import RESUME_BATCHES, read_resumed, resumable_extract
from sitereg.session import run_dir
from sitereg.sources.tables import read_table


def test_any_markup_is_read():
    for odd in ("<![foo bar]]>", "<![ x ]>", "<![CDATA[ x ]]>", "<![if !IE]>"):
        assert title_and_industry(f"{odd}<title>Mill</title>").title == "Mill"
    assert title_and_industry("<title>A</b></title>").title_error != "title_child_tag"


def test_newest_extract_is_found(spark, small):
    extract = read_table(spark, small, "registry_extract")
    # a later month's file, made up from the newest one
    later = extract.where(F.col("source_file") == newest_extract(extract)).limit(5) \
        .withColumn("source_file", F.lit("companies-2099-04.tsv")).withColumn("company_name", F.lit("LATER PTY LTD"))
    names = clean_registry(extract.unionByName(later)).select("company_name").distinct().collect()
    assert [r.company_name for r in names] == ["LATER PTY LTD"]


def test_text_checks(spark):
    rows = spark.createDataFrame([("abc  \n", "51824753556\n"), ("abc  ", "51824753556")], "t string, a string") \
        .select(text_length("t").alias("n"), abn_check("a").alias("c")).collect()
    assert [tuple(r) for r in rows] == [(6, "bad_format"), (3, "ok")]


def test_long_path_is_one_component(spark):
    path = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert connected_components(path).select("component").distinct().collect()[0].component == 0


def test_payloads_are_not_shuffled(spark, small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sites = extract_websites(read_table(spark, small, "warc_records").repartition(8), read_table(spark, small, "index_lines"))
        plan = sites._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    join, decode = plan.index("Join Inner"), plan.index("ArrowEvalPython")
    assert join < decode  # the join stands above the decoding, so it only sees what the pages gave


def test_resume_after_a_stop_in_the_completion_write(spark, small):
    whole = extract_websites(read_table(spark, small, "warc_records"), read_table(spark, small, "index_lines")).count()
    state = run_dir(spark, "test-resume")
    resumable_extract(spark, small, state, archives_per_batch=2, stop_after=1)
    done = spark.read.schema("archive string, part string").parquet(f"{state}/done").collect()
    # the same state as if only one of the batch's completion rows had been committed
    cut = run_dir(spark, "test-resume")
    spark.createDataFrame(done[:1], "archive string, part string").write.parquet(f"{cut}/done")
    assert resumable_extract(spark, small, cut, archives_per_batch=2).count() == whole
    # and as if none had: the folder is there, without files
    empty = run_dir(spark, "test-resume")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{empty}/done")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    assert read_resumed(spark, empty).count() == 0
    assert resumable_extract(spark, small, empty, archives_per_batch=50).count() == whole


def test_batches_do_not_grow_with_the_archives(spark, tmp_path):
    # archives, pages and index lines made up for the test; the index doesn't name the first archive
    page = b"HTTP/1.1 200 OK\r\n\r\n<title>Mill</title>"
    names = [f"arc/{i:02}.warc.gz" for i in range(19)]
    spark.createDataFrame([(i, a, 0, "response", f"https://mill{i}.com.au/", page) for i, a in enumerate(names)],
                          "record_id long, archive string, record_no int, rec_type string, target_uri string, payload binary") \
        .write.parquet(f"{tmp_path}/warc_records.parquet")
    spark.createDataFrame([(i, "C", json.dumps({"url": "https://mill.com.au/", "filename": a})) for i, a in enumerate(names[1:])],
                          "line_id long, crawl string, line string").write.parquet(f"{tmp_path}/index_lines.parquet")
    state = run_dir(spark, "test-resume")
    stopped = resumable_extract(spark, str(tmp_path), state, stop_after=1)
    assert 0 < stopped.count() < 18
    assert sorted(r.archive for r in resumable_extract(spark, str(tmp_path), state).collect()) == names[1:]
    done = spark.read.parquet(f"{state}/done")
    assert done.count() == 19 and done.select("part").distinct().count() <= 1 + RESUME_BATCHES
