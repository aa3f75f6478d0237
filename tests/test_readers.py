import gzip
import json
import zipfile

from pyspark.sql import functions as F

from sitereg.plans.mapping import name_mapping
from sitereg.plans.registry import clean_bulk_records, clean_registry
from sitereg.plans.sites import extract_websites, indexed_sites, load_websites
from sitereg.sources.register_xml import read_register_zips
from sitereg.sources.registry_files import read_registry_tsv, register_rows
from sitereg.sources.warc import _date, manifest_status, read_warc, split_scan, with_record_ids


def warc_member(rec_type, uri, block):
    headers = [b"WARC/1.1", b"WARC-Type: " + rec_type, b"WARC-Date: 2026-01-08T12:06:38.247889Z",
               b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    if uri:
        headers.insert(2, b"WARC-Target-URI: " + uri)
    return gzip.compress(b"\r\n".join(headers) + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_warc_reader_reads_each_file_once_and_survives_damage(spark, tmp_path):
    # made-up archive records for the test
    good = b"".join([warc_member(b"warcinfo", None, b"software: x\r\n"),
                     warc_member(b"response", b"https://a.com.au/", b"HTTP/1.1 200 OK\r\n\r\n<title>A</title>"),
                     warc_member(b"response", b"https://b.com.au/", b"HTTP/1.1 200 OK\r\n\r\n<title>B</title>")])
    (tmp_path / "good.warc.gz").write_bytes(good)
    # a deliberately truncated copy, cut inside the last record
    (tmp_path / "cut.warc.gz").write_bytes(good[:-25])
    manifest = spark.createDataFrame([("good.warc.gz",), ("good.warc.gz",), ("cut.warc.gz",), ("gone.warc.gz",)],
                                     "path string")
    records, errors = split_scan(read_warc(manifest, str(tmp_path)))
    rows = sorted((r["archive"], r["record_no"], r["rec_type"], r["target_uri"]) for r in records.collect())
    assert rows == [("cut.warc.gz", 0, "warcinfo", None), ("cut.warc.gz", 1, "response", "https://a.com.au/"),
                    ("good.warc.gz", 0, "warcinfo", None), ("good.warc.gz", 1, "response", "https://a.com.au/"),
                    ("good.warc.gz", 2, "response", "https://b.com.au/")]
    first = records.where("archive = 'good.warc.gz' AND record_no = 1").first()
    assert first["payload"].endswith(b"<title>A</title>")
    assert str(first["warc_date"]) == "2026-01-08 12:06:38.247889"
    kinds = sorted((r["archive"], r["error"].split(":")[0]) for r in errors.collect())
    assert kinds == [("cut.warc.gz", "damaged"), ("gone.warc.gz", "missing")]
    status = {r["path"]: r["error"] for r in manifest_status(manifest, str(tmp_path)).collect()}
    assert status == {"good.warc.gz": None, "cut.warc.gz": None, "gone.warc.gz": "missing"}


def test_archives_are_dealt_over_tasks(spark, tmp_path):
    # names of archives that don't exist, made up for the test
    manifest = spark.createDataFrame([(f"gone-{i}.warc.gz",) for i in range(40)], "path string")
    for rows in (read_warc(manifest, str(tmp_path)), manifest_status(manifest, str(tmp_path))):
        dealt = rows.groupBy(F.spark_partition_id()).count().collect()
        assert len(dealt) > 1 and max(r["count"] for r in dealt) <= 20


def test_record_dates():
    assert str(_date("2026-01-08T12:06:38Z")) == "2026-01-08 12:06:38"
    assert str(_date("2026-01-08T12:06:38.5+02:00")) == "2026-01-08 10:06:38.500000"
    assert _date(None) is None and _date("2026-13-08T12:06:38Z") is None and _date("soon") is None


def test_tsv_reader_keeps_text_and_numbers_lines(spark, tmp_path):
    # made-up register rows for the test, with a quoted tab, newline and doubled quote
    folder = tmp_path / "source_file=companies-2026-03.tsv"
    folder.mkdir()
    text = ('company_name\tacn\tabn\n'
            '  PADDED NAME \t000000001\t00012345678\n'
            '"TAB\tNEW\nLINE ""Q"""\t000000002\t\n'
            'PLAIN\t000000003\t51 824 753 556\n')
    (folder / "part-0.csv").write_text(text, encoding="utf-8")
    rows = sorted(tuple(r) for r in read_registry_tsv(spark, str(tmp_path)).collect())
    assert rows == [("companies-2026-03.tsv", 1, "  PADDED NAME ", "000000001", "00012345678"),
                    ("companies-2026-03.tsv", 2, 'TAB\tNEW\nLINE "Q"', "000000002", None),
                    ("companies-2026-03.tsv", 3, "PLAIN", "000000003", "51 824 753 556")]


def test_files_lead_to_a_mapping(spark, tmp_path):
    # a made-up archive and a made-up register file with the register's own headers
    (tmp_path / "a.warc.gz").write_bytes(
        warc_member(b"response", b"https://mill.com.au/", b"HTTP/1.1 200 OK\r\n\r\n<title>MILL PTY LTD</title>")
        + warc_member(b"response", b"https://bread.com.au/", b"HTTP/1.1 200 OK\r\n\r\n<title>Bread</title>")
        + warc_member(b"response", b"https://other.org/?from=x.com.au", b"HTTP/1.1 200 OK\r\n\r\n<title>Other</title>"))
    register = tmp_path / "register"
    register.mkdir()
    (register / "companies-2026-03.tsv").write_text(
        "Company Name\tACN\tType\tStatus\tCurrent Name Indicator\tABN\n"
        "MILL PTY LTD\t000000001\tAPTY\tREGD\tY\t00012345678\n"
        "OLD MILL PTY LTD\t000000001\tAPTY\tREGD\t\t00012345678\n", encoding="utf-8")
    records, _ = split_scan(read_warc(spark.createDataFrame([("a.warc.gz",)], "path string"), str(tmp_path)))
    index = spark.createDataFrame([(1, "c", '{"url": "https://mill.com.au/", "filename": "a.warc.gz"}')],
                                  "line_id bigint, crawl string, line string")
    sites, _ = load_websites(extract_websites(with_record_ids(records), index, match="host"))
    companies = clean_registry(register_rows(read_registry_tsv(spark, str(register))))
    assert [(r.company_name, r.business_status, r.entity_type) for r in companies.collect()] == [("MILL PTY LTD", "REGD", "APTY")]
    found = {(r.website_id, r.abn, float(r.confidence_score)) for r in name_mapping(sites, companies).collect()}
    assert found == {(1, None, 0.8), (2, "00012345678", 1.0)}


def test_single_records_are_read_by_their_place(spark, tmp_path):
    # made-up archive records and index lines for the test; between the records lie bytes that are no archive
    page = b"HTTP/1.1 200 OK\r\n\r\n<title>%s</title>"
    urls = ["https://a.com.au/", "https://B.COM.AU/x", "https://c.org/?to=x.com.au", "https://a.com.au/"]
    data, lines = b"\0" * 64, []
    for n, url in enumerate(urls):
        member = warc_member(b"response", url.encode(), page % f"Page {n}".encode())
        lines.append({"url": url, "filename": "a.warc.gz", "offset": str(len(data)), "length": str(len(member))})
        data += member + b"junk"
    request = warc_member(b"request", b"https://a.com.au/", b"GET / HTTP/1.1\r\n\r\n")
    lines.append({"url": "https://request.com.au/", "filename": "a.warc.gz", "offset": str(len(data)), "length": str(len(request))})
    (tmp_path / "a.warc.gz").write_bytes(data + request)
    first = lines[0]
    lines += [first, first | {"url": "https://cut.com.au/", "offset": lines[1]["offset"], "length": "9"},
              first | {"url": "https://beyond.com.au/", "offset": "99999999"}, first | {"url": "https://junk.com.au/", "offset": "3"},
              first | {"url": "https://gone.com.au/", "filename": "gone.warc.gz"}, {"url": "https://nowhere.com.au/", "filename": "a.warc.gz"},
              first | {"url": "https://gone.com.au/", "filename": "gone.warc.gz"}]
    index = spark.createDataFrame([(n, "c", json.dumps(line)) for n, line in enumerate(lines)], "line_id bigint, crawl string, line string")
    sites, errors = indexed_sites(index, str(tmp_path))
    assert sorted((r.url, r.company_name) for r in sites.collect()) == [
        ("https://B.COM.AU/x", "Page 1"), ("https://a.com.au/", "Page 0"), ("https://a.com.au/", "Page 3")]
    assert sorted((r.url, r.error.split(":")[0]) for r in errors.collect()) == [
        ("https://beyond.com.au/", "damaged"), ("https://gone.com.au/", "missing"), ("https://gone.com.au/", "missing"),
        ("https://junk.com.au/", "damaged"), ("https://nowhere.com.au/", "no place given"), ("https://request.com.au/", "not a response")]
    none, nothing = indexed_sites(index.limit(0), str(tmp_path))
    assert none.isEmpty() and nothing.isEmpty()


def test_zipped_register_files_give_the_clean_registry(spark, tmp_path):
    # made-up register records for the test; the last file is cut short on purpose
    record = "<ABR><ABN>{}</ABN><Name>{}</Name><Postcode>{}</Postcode></ABR>"
    files = {"b.zip": {"1.xml": [("1", "LATER", "0001")]},
             "a.zip": {"2.xml": [("1", "SECOND", "0002")], "1.xml": [("1", " A &amp;&#13;B ", "0800"), ("2", "", ""), ("", "NAMELESS", "7000")], "readme.txt": []}}
    for archive, members in files.items():
        with zipfile.ZipFile(tmp_path / archive, "w") as out:
            for name, rows in members.items():
                out.writestr(name, "<T xmlns='urn:x'>" + "".join(record.format(*row) for row in rows) + "</T>")
            if archive == "b.zip":
                out.writestr("2.xml", "<T>" + record.format("3", "WHOLE", "3000") + "<ABR><ABN>4</ABN>")
    (tmp_path / "c.zip").write_bytes(b"no archive")
    manifest = spark.createDataFrame([(p,) for p in ("b.zip", "a.zip", "a.zip", "c.zip", "gone.zip", None)], "path string")
    records = read_register_zips(manifest, str(tmp_path)).cache()
    assert sorted((r.archive, r.member or "", r.error.split(":")[0]) for r in records.where("error IS NOT NULL").collect()) == [
        ("b.zip", "2.xml", "damaged"), ("c.zip", "", "damaged"), ("gone.zip", "", "missing")]
    assert sorted((r.abn or "", r.company_name, r.business_status, r.postcode) for r in clean_bulk_records(records).collect()) == [
        ("", "NAMELESS", "Unknown", "7000"), ("1", " A &\rB ", "Unknown", "0800"), ("2", "", "Unknown", None), ("3", "WHOLE", "Unknown", "3000")]
    assert clean_bulk_records(read_register_zips(manifest.limit(0), str(tmp_path))).isEmpty()
