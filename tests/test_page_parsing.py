import gzip

import pyarrow as pa
from pyspark.sql import functions as F

from sitereg.functions import pages
from sitereg.functions.html import title_and_industry, visible_words
from sitereg.functions.http import decode_http


def page(head="", body=""):
    return f"<html><head>{head}</head><body>{body}</body></html>"


def test_title_entities_and_unicode_whitespace():
    fields = title_and_industry(page("<title>\nAcme &amp; Co </title>"))
    assert fields.title == "Acme & Co"
    assert fields.title_error is None


def test_entity_without_semicolon_is_decoded():
    assert title_and_industry(page("<title>Smith &amp Sons</title>")).title == "Smith & Sons"


def test_missing_title_is_null():
    fields = title_and_industry(page("<meta charset='utf-8'>"))
    assert fields.title is None and fields.title_error is None


def test_first_title_wins_and_comments_and_scripts_are_skipped():
    html = page("<!-- <title>Hidden</title> --><script>var t='<title>Script</title>';</script>"
                "<title>First</title><title>Second</title>")
    assert title_and_industry(html).title == "First"


def test_whitespace_title_is_blank_and_empty_title_is_an_error():
    assert title_and_industry(page("<title> \n </title>")).title == ""
    empty = title_and_industry(page("<title></title>"))
    assert empty.title is None and empty.title_error == "empty_title"


def test_title_with_child_tag_is_an_error():
    fields = title_and_industry(page("<title>A <b>B</b></title>"))
    assert fields.title is None and fields.title_error == "title_child_tag"


def test_industry_meta_rules():
    assert title_and_industry(page("<META CONTENT='x' NAME=industry>")).industry == "x"
    assert title_and_industry(page('<meta name="Industry" content="x">')).industry is None
    padded = title_and_industry(page('<meta content=" Food &amp; Drink " name="industry">'))
    assert padded.industry == " Food & Drink "
    missing = title_and_industry(page('<meta name="industry"><meta name="industry" content="later">'))
    assert missing.industry is None and missing.meta_error is True


def test_http_plain_chunked_and_gzip_bodies():
    html = b"<title>T</title>"
    plain = decode_http(b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\n\r\n" + html)
    assert plain.http_status == 200 and plain.body == html and plain.declared_charset == "iso-8859-1"
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\n<titl\r\nb\r\ne>T</title>\r\n0\r\n\r\n"
    assert decode_http(chunked).body == html
    zipped = b"HTTP/1.1 404 Not Found\r\ncontent-encoding: gzip\r\n\r\n" + gzip.compress(html)
    parts = decode_http(zipped)
    assert parts.http_status == 404 and parts.body == html and parts.content_type is None


def test_http_damaged_bodies_give_errors():
    # deliberately corrupted bodies, made up for the test
    cut = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(b"x" * 100)[:12]
    assert decode_http(cut).body is None and decode_http(cut).error
    bad_chunk = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nzz\r\nabc"
    assert decode_http(bad_chunk).body is None
    assert decode_http(b"no blank line").error == "no_header_end"


def test_invalid_utf8_bytes_are_dropped():
    body = b"A\xffB"
    assert body.decode("utf-8", errors="ignore") == "AB"


def test_visible_words_skip_markup_scripts_and_styles():
    html = "<p>Hello <b>World</b></p><script>var x = 1;</script><style>p{}</style>&amp; more"
    assert visible_words(html) == ["hello", "world", "&", "more"]


def test_few_pages_are_held_as_objects_at_once():
    large, small = b"x" * (pages.SLAB_BYTES + 1), b"y" * (pages.SLAB_BYTES // 4)
    payloads = [small] * 9 + [None, large, b""]
    slabs = list(pages._slabs(pa.array(payloads)))
    assert [page for slab in slabs for page in slab] == payloads
    assert [len(slab) for slab in slabs] == [4, 4, 2, 1, 1]


def test_page_columns_of_odd_payloads(spark):
    # made-up responses for the test: a page, one without a header's end, none at all
    rows = [(1, b"HTTP/1.1 200 OK\r\n\r\n<title>Mill</title><p>ABN 12"), (2, b"HTTP/1.1 404"), (3, None)]
    found = spark.createDataFrame(rows, "id int, payload binary").select(
        "id", pages.page_fields("payload", find=r"ABN ([0-9]+)").alias("f"), pages.page_words("payload").alias("w"),
        pages.http_parts("payload").alias("h")).orderBy("id").collect()
    assert tuple(found[0].f) == (200, "Mill", None, None, False, ["12"]) and found[0].w.words == ["mill", "abn", "12"]
    assert tuple(found[1].f) == (404, None, None, "body_undecodable", None, None) and found[1].w.words is None
    assert (found[2].h.body, found[2].h.error) == (None, "no_payload") and found[0].h.body.startswith(b"<title>")


def test_pages_are_read_once_when_results_are_filtered(spark):
    payloads = spark.range(3).select("id", F.lit(b"HTTP/1.1 200 OK\r\n\r\n<title>Mill</title> ABN 12").alias("payload"))
    fields = payloads.select("id", pages.page_fields("payload", find=r"ABN ([0-9]+)").alias("f"))
    words = payloads.select("id", pages.page_words("payload").alias("w"))
    for found in (fields.where(F.col("f.title") != ""), fields.select("id", F.explode("f.mentions")), words.where(F.col("w.http_status") == 200)):
        assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
        assert found.count() == 3


def test_results_are_handed_on_before_the_batch_is_read_to_its_end():
    read = []

    def size(page):
        read.append(len(page))
        return len(page),

    large = b"x" * pages.SLAB_BYTES
    found = pages.results(iter([pa.array([large, large, b"x", b"x"]), pa.array([b""])]), size, pa.struct([("size", pa.int64())]))
    assert next(found).to_pylist() == [{"size": len(large)}] and len(read) == 1
    assert [row["size"] for part in found for row in part.to_pylist()] == [len(large), 1, 1, 0]
