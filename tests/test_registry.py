import datetime as dt
from pyspark.sql import functions as F

from sitereg.plans import registry
from sitereg.sources.tables import read_table

EXTRACT_SCHEMA = ("src_row bigint, source_file string, company_name string, acn string, company_type string, "
                  "company_class string, status string, registered_on string, previous_state string, "
                  "modified_flag string, current_name_ind string, abn string, current_name string")


def extract_rows(spark, rows):
    full = [(r[0], r[1], r[2], "000000001", r[3], "LMSH", r[4], "01/01/2000", "", "N", r[5], r[6], "")
            for r in rows]
    return spark.createDataFrame(full, EXTRACT_SCHEMA)


def test_clean_registry_dedups_fills_and_keeps_raw_abns(spark):
    f = "companies-2026-03.tsv"
    df = extract_rows(spark, [
        (5, f, "ACME PTY LTD", "APTY", "REGD", "Y", "00000000001"),
        (2, f, "ACME OLD NAME", "APTY", "REGD", "", "00000000001"),
        (3, f, None, None, None, "Y", None),
        (4, f, "NULL KEY TWO", "APTY", "REGD", "Y", ""),
        (6, f, "SPACED", "APUB", "REGD", "Y", "51 824 753 556"),
        (7, f, "PLAIN", "APUB", "regd", "Y", "51824753556"),
        (1, "companies-2026-02.tsv", "OLDER FILE", "APTY", "REGD", "Y", "99999999999"),
    ])
    as_of = dt.datetime(2026, 4, 1, 12, 0, 0)
    out = {r["abn"]: r for r in registry.clean_registry(df, as_of=as_of).collect()}
    assert set(out) == {"00000000001", None, "51 824 753 556", "51824753556"}
    assert out["00000000001"]["company_name"] == "ACME OLD NAME"
    assert out[None]["company_name"] == "" and out[None]["business_status"] == "Unknown"
    assert out[None]["entity_type"] == "Unknown"
    assert all(r["postcode"] is None and r["updated_at"] == as_of for r in out.values())


def test_abn_validation_checks(spark):
    f = "companies-2026-03.tsv"
    df = extract_rows(spark, [
        (1, f, "A", "APTY", "REGD", "Y", "51 824 753 556"),
        (2, f, "B", "APTY", "REGD", "Y", "51824753557"),
        (3, f, "C", "APTY", "REGD", "Y", "5182475355"),
        (4, f, "D", "APTY", "REGD", "Y", ""),
        (5, f, "E", "APTY", "REGD", "Y", None),
    ])
    checks = {r["src_row"]: (r["abn_digits"], r["check"]) for r in registry.validate_abns(df).collect()}
    assert checks == {1: ("51824753556", "ok"), 2: ("51824753557", "bad_checksum"),
                      3: ("5182475355", "bad_format"), 4: (None, "missing"), 5: (None, "missing")}


def test_monthly_upsert_takes_newest_file_and_name_history_intervals(spark):
    rows = [
        (1, "companies-2026-01.tsv", "ALPHA", "APTY", "REGD", "Y", "111"),
        (2, "companies-2026-02.tsv", "ALPHA", "APTY", "REGD", "Y", "111"),
        (3, "companies-2026-03.tsv", "ALPHA NEW", "APTY", "REGD", "Y", "111"),
        (4, "companies-2026-01.tsv", "BETA", "APTY", "REGD", "Y", "222"),
        (5, "companies-2026-03.tsv", "GAMMA", "APTY", "DRGD", "Y", "333"),
    ]
    df = extract_rows(spark, rows)
    upsert = {r["abn"]: (r["company_name"], r["source_file"]) for r in registry.monthly_upsert(df).collect()}
    assert upsert == {"111": ("ALPHA NEW", "companies-2026-03.tsv"), "222": ("BETA", "companies-2026-01.tsv"),
                      "333": ("GAMMA", "companies-2026-03.tsv")}
    history = sorted((r["abn"], r["company_name"], str(r["valid_from"]), str(r["valid_to"]), r["is_current"])
                     for r in registry.name_history(df).collect())
    assert history == [
        ("111", "ALPHA", "2026-01-01", "2026-03-01", False),
        ("111", "ALPHA NEW", "2026-03-01", "None", True),
        ("222", "BETA", "2026-01-01", "2026-02-01", False),
        ("333", "GAMMA", "2026-03-01", "None", True),
    ]


def test_former_names_lists_sorted_distinct_former_names(spark):
    f = "companies-2026-03.tsv"
    df = extract_rows(spark, [
        (1, f, "NEW NAME", "APTY", "REGD", "Y", "111"),
        (2, f, "OLD B", "APTY", "REGD", "", "111"),
        (3, f, "OLD A", "APTY", "REGD", None, "111"),
        (4, f, "NEW NAME", "APTY", "REGD", "", "111"),
        (5, f, "ONLY FORMER", "APTY", "REGD", "", "222"),
    ])
    out = {r["abn"]: (r["current_name"], r["former_names"]) for r in registry.former_names(df).collect()}
    assert out == {"111": ("NEW NAME", ["OLD A", "OLD B"]), "222": (None, ["ONLY FORMER"])}


def test_registry_tables_read_whole(spark, small):
    extract = read_table(spark, small, "registry_extract")
    validated = registry.validate_abns(extract)
    assert validated.count() == extract.count()
    assert validated.where(F.col("check").isNull()).count() == 0


def test_upserting_files_in_order_equals_the_one_pass_result_and_is_idempotent(spark, tmp_path):
    rows = [
        (1, "companies-2026-01.tsv", "ALPHA", "APTY", "REGD", "Y", "111"),
        (2, "companies-2026-02.tsv", "ALPHA TWO", "APTY", None, "Y", "111"),
        (3, "companies-2026-01.tsv", "NULL KEY", "APTY", "REGD", "Y", None),
        (4, "companies-2026-02.tsv", "NULL KEY B", "APTY", "REGD", "Y", ""),
        (5, "companies-2026-01.tsv", "GONE LATER", "APTY", "REGD", "Y", "222"),
        (6, "companies-2026-02.tsv", "ALPHA DUP", "APTY", "REGD", "Y", "111"),
    ]
    df = extract_rows(spark, rows)
    applied = registry.apply_extracts(spark, df, str(tmp_path / "registry"))
    expected = registry.monthly_upsert(df)
    assert applied.exceptAll(expected).count() == 0 and expected.exceptAll(applied).count() == 0
    again = registry.upsert_extract(applied, df.where("source_file = 'companies-2026-02.tsv'"))
    assert again.exceptAll(applied).count() == 0 and applied.exceptAll(again).count() == 0
    out = {r["abn"]: (r["company_name"], r["business_status"]) for r in applied.collect()}
    assert out == {"111": ("ALPHA TWO", "Unknown"), None: ("NULL KEY B", "REGD"), "222": ("GONE LATER", "REGD")}
