"""Companies at capture time and owners of hosts, against plain searches."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from sitereg.plans import ownership, registry, sites
from sitereg.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_companies_at_capture_equal_a_plain_search(spark, base):
    found = ownership.company_at_capture_job(spark, base)
    titles = {(r.archive, r.record_no): r for r in sites.sites_from_tables(spark, base).collect()}
    versions, current = defaultdict(list), {}
    for v in registry.name_history(read_table(spark, base, "registry_extract")).collect():
        versions[v.company_name].append(v)
        if v.is_current:
            current[v.abn] = (v.company_name, v.status)
    expected = []
    for r in read_table(spark, base, "warc_records").select("archive", "record_no", "record_id", "warc_date").collect():
        site = titles.get((r.archive, r.record_no))
        if site is None or not site.company_name:
            continue
        day = r.warc_date.date()
        expected += [(r.record_id, site.url, day, site.company_name, v.abn, v.status, *current.get(v.abn, (None, None)))
                     for v in versions[site.company_name] if v.valid_from <= day and (v.valid_to is None or day < v.valid_to)]
    assert expected and sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("hot_rows", [3, 10 ** 6])
def test_dates_meet_their_versions(spark, hot_rows):
    """Made-up versions: ends and beginnings count as they should, also for names that many companies bore."""
    day = dt.date
    events = [(i, "Common" if i % 2 else "Rare", day(2024, 1, 30) + dt.timedelta(days=i)) for i in range(40)] + [(99, None, day(2024, 2, 1)), (98, "Rare", None)]
    versions = [("Common", f"c{i}", day(2000 + i % 25, 1 + i % 12, 1), None if i % 3 else day(2024, 2, 1 + i % 28)) for i in range(60)]
    versions += [("Rare", "r1", day(2024, 2, 1), day(2024, 2, 3)), ("Rare", "r2", day(2024, 2, 3), None), (None, "r3", day(2000, 1, 1), None)]
    found = ownership.join_at_date(spark.createDataFrame(events, "id int, name string, day date"),
                                   spark.createDataFrame(versions, "name string, abn string, valid_from date, valid_to date"), "name", "day", hot_rows)
    expected = [(i, abn) for i, name, on in events for known, abn, begin, end in versions
                if name == known and name and on and begin <= on and (end is None or on < end)]
    assert sorted((r.id, r.abn) for r in found.collect()) == sorted(expected)
    nothing = spark.createDataFrame([], "id int, name string, day date")
    assert ownership.join_at_date(nothing, spark.createDataFrame(versions, "name string, abn string, valid_from date, valid_to date"), "name", "day").isEmpty()


def plain_owners(urls, pointers):
    host = lambda url: re.match(r"[^:/?#]*", re.match(r"[^/?#]*", url.split("://", 1)[-1]).group().rsplit("@", 1)[-1]).group().lower()
    points = defaultdict(set)
    for site, company in pointers:
        points[site].add(company)
    found = []
    for site, url in urls.items():
        voters = [points[s] for s, other in urls.items() if host(other) == host(url) and points.get(s)]
        most = Counter(c for companies in voters for c in companies).most_common(2)
        owned = most and most[0][1] * 2 > len(voters) and (len(most) == 1 or most[1][1] < most[0][1])
        found.append((site, url, host(url), most[0][0] if owned else None, len(voters), most[0][1] if owned else 0))
    return sorted(found)


def test_votes_decide_owners(spark):
    """Made-up hosts: one owned, a tie of two, a directory, and one that nobody votes on."""
    urls = {1: "https://a.com.au/1", 2: "http://A.com.au:80/2", 3: "https://u@a.com.au/3", 4: "https://tie.com.au/", 5: "https://tie.com.au/2",
            6: "a.com.au/no-scheme", 7: "https://d.com.au/1", 8: "https://d.com.au/2", 9: "https://d.com.au/3", 10: "https://silent.com.au/?u=a.com.au"}
    pointers = [(1, "11"), (2, "11"), (2, "22"), (4, "11"), (4, "22"), (5, "11"), (5, "22"), (7, "1"), (8, "2"), (9, "3")]
    found = ownership.site_owners(spark.createDataFrame(list(urls.items()), "website_id long, url string"),
                                  spark.createDataFrame(pointers, "website_id long, company string"))
    rows = sorted(map(tuple, found.collect()))
    assert rows == plain_owners(urls, pointers)
    assert [r[3] for r in rows] == ["11", "11", "11", None, None, "11", None, None, None, None]
