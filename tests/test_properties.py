"""Properties that must hold for any input: dedup is idempotent, numbering ignores partitioning,
and the mapping keeps every site with gap-free ids."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sitereg.operators.dedup import first_per_key
from sitereg.operators.numbering import number_rows
from sitereg.plans.mapping import name_mapping

names = st.sampled_from(["", "ACME", "BETA", "GAMMA PTY LTD", None])
SLOW = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 50)), min_size=1, max_size=40))
def test_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int")
    once = first_per_key(df, ["k"], ["o"])
    twice = first_per_key(once, ["k"], ["o"])
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


@SLOW
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=60, unique=True), st.integers(1, 9))
def test_numbering_does_not_depend_on_partitioning(spark, keys, partitions):
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(partitions)
    got = {r["k"]: r["n"] for r in number_rows(df, ["k"], "n", partitions=partitions).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys), start=1)}


@SLOW
@given(st.lists(names, min_size=1, max_size=12), st.lists(st.tuples(st.sampled_from(["1", "2", "3", None]), names),
                                                          max_size=12))
def test_mapping_keeps_every_site_and_numbers_without_gaps(spark, site_names, companies):
    sites = spark.createDataFrame([(i + 1, n) for i, n in enumerate(site_names)],
                                  "website_id bigint, company_name string")
    registry = spark.createDataFrame(companies, "abn string, company_name string")
    rows = name_mapping(sites, registry).collect()
    assert {r["website_id"] for r in rows} == set(range(1, len(site_names) + 1))
    assert sorted(r["mapping_id"] for r in rows) == list(range(1, len(rows) + 1))
    assert all(r["confidence_score"] in (0.8, 1.0) for r in rows)
    unmatched = [r for r in rows if r["confidence_score"] == 0.8]
    assert all(r["abn"] is None for r in unmatched)
