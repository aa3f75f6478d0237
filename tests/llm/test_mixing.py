"""How documents are mixed to target weights."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sitereg.llm import mixing


def plain_targets(sizes):
    """Share 150 % by weight, again and again, until no source is above twice its size; ``sizes`` in order of the sources."""
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    targets, open_ones, left = [0.0] * len(sizes), set(range(len(sizes))), 1.5 * sum(sizes)
    while open_ones:
        level = left / sum(weights[i] for i in open_ones)
        over = {i for i in open_ones if weights[i] * level >= 2 * sizes[i]}
        for i in over or open_ones:
            targets[i] = 2 * sizes[i] if over else weights[i] * level
        left -= sum(2 * sizes[i] for i in over)
        open_ones = open_ones - over if over else set()
    return targets


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts of eight sources, one of them with a third of all rows, with repeated, null and empty ones."""
    draw = random.Random(5)
    source = lambda i: "hot" if i % 3 == 0 else draw.choice(["a", "b", "", "é", "Z", None, "漢"])
    rows = [(i, "w " * min(3000, int(draw.paretovariate(0.8) * 5)), source(i), "mine") for i in range(6000)]
    rows += [rows[7]] * 40 + [(None, "no number", "a", "mine"), (None, None, "a", "mine"), (9001, "", None, "mine"), (9002, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, place string")


def test_sources_come_near_their_targets(spark, texts, monkeypatch):
    monkeypatch.setattr(mixing, "LEAF", 50)  # some 120 leaves, so that there are several levels
    mixed = mixing.mix_sources(texts)
    assert mixed.columns == ["doc_id", "size", "source_size", "target", "taken"]
    rows = mixed.collect()
    given = texts.collect()
    assert sorted((r.doc_id or -1, r.size) for r in rows) == sorted(
        (r.doc_id or -1, len(re.findall("[^\x20\x09-\x0d]+", r.text or ""))) for r in given)
    words = defaultdict(int)
    for r in given:
        words[r.source] += len((r.text or "").split())
    names = sorted(words, key=lambda s: (s is None, (s or "").encode()))
    expected = dict(zip([words[n] for n in names], plain_targets([words[n] for n in names])))
    assert len(expected) == len(names)  # sizes tell the sources apart
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        assert r.target == pytest.approx(expected[r.source_size])
        taken[r.source_size] += r.taken
        largest[r.source_size] = max(largest[r.source_size], r.size)
    for size, target in expected.items():
        assert abs(taken[size] - target) <= largest[size] / 2 + 1e-6
    # another layout of the table gives the same mix
    again = mixing.mix_sources(texts.repartition(7, F.rand(3)))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_meeting_documents_keep_their_mean():
    sums, settled = [0.0, 0.0], 0
    for i in range(20_000):
        one, other = mixing.Open(1, 1, 0, 0, 10, 3.0), mixing.Open(2, 1, 0, 0, 4, 3.0)
        mixing.meet(one, other, (i + 0.5) / 20_000)
        assert one.want + other.want == pytest.approx(6)
        settled += one.want in (0, 10) or other.want in (0, 4)
        sums = [sums[0] + one.want, sums[1] + other.want]
    assert settled == 20_000
    assert [s / 20_000 for s in sums] == pytest.approx([3, 3], abs=0.01)


def test_without_documents(spark, texts):
    assert mixing.mix_sources(texts.limit(0)).collect() == []
    assert [tuple(r) for r in mixing.mix_sources(texts.where("text IS NULL")).select("size", "taken").distinct().collect()] == [(0, 0)]
