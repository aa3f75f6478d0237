"""The streamed mapping equals the one made from whole tables, in any order, with any batches and after any stop."""

import os

import pytest

from sitereg.plans import mapping
from sitereg.sinks.lasting import Run
from sitereg.sources.tables import read_table
from sitereg.streaming import continuous


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("newest_first, files_a_batch", [(True, 1), (False, None)])
def test_mapping_follows_whatever_arrives(spark, small, tmp_path, monkeypatch, newest_first, files_a_batch):
    monkeypatch.setattr(continuous, "COMPACTED", 3)
    sites, _, links = mapping.mapping_inputs(spark, small)
    expected = rows(links.join(sites, "website_id").select("url", "abn", "confidence_score"))
    index_lines = read_table(spark, small, "index_lines")
    pieces = {}
    for name, column in (("warc_records", "record_no"), ("registry_extract", "source_file")):
        read_table(spark, small, name).repartitionByRange(4, column).write.parquet(str(tmp_path / "all" / name))
        pieces[name] = sorted((tmp_path / "all" / name).glob("*.parquet"), reverse=newest_first)
        (tmp_path / name).mkdir()
    run = lambda: continuous.continuous_mapping(spark, str(tmp_path / "warc_records"), str(tmp_path / "registry_extract"), index_lines,
                                                str(tmp_path / "state"), files_a_batch)
    arrive = lambda name, part: [os.link(p, tmp_path / name / p.name) for p in pieces[name][part]]
    arrive("warc_records", slice(0, 2))
    arrive("registry_extract", slice(0, 1))
    early = rows(run())
    assert early and early != expected
    arrive("warc_records", slice(2, None))
    arrive("registry_extract", slice(1, None))
    # a made-up stop after a batch's record was written, but before the stream knew
    finish = Run.finish
    def stopping(self):
        finish(self)
        raise Stopped
    monkeypatch.setattr(Run, "finish", stopping)
    with pytest.raises(Exception, match="Stopped"):
        run()
    monkeypatch.setattr(Run, "finish", finish)
    assert rows(run()) == expected
    assert rows(run()) == expected  # nothing new
    assert rows(spark.table("continuous_sites.site_mapping")) == expected
