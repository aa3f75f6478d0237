"""Divergences between sources equal a plain count."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sitereg.llm import divergence


def plain(rows):
    """All rows of the result, from counters over whole texts."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower))
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang, held in documents.items():
        kept = [t for t, n in held.items() if n >= 10]
        share = lambda counts: {t: 1 + 10 ** 9 * (counts[t] + 2) // (sum(counts[k] for k in kept) + 2 * len(kept)) for t in kept}
        own = {s: share(c) for (x, s), c in groups.items() if x == lang}
        common = share(sum((c for (x, _), c in groups.items() if x == lang), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-f(p[t], common[t]), t.encode()) for t in kept if groups[lang, source][t] and p[t] > common[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with few words, so that many values tie, and with odd ones."""
    draw = random.Random(2)
    words = ["Bread", "salt", "ÄPFEL", "Été", "漢字", "x1y", "don't", "mill\x00stone", "a_b", "zebra", " gap"]
    made = [(i, " ".join(draw.choices(words[i % 4:], k=draw.randrange(12))), draw.choice(["en", "de", None, "q"]) if i % 3 else "en",
             "hot" if i % 3 else draw.choice(["a", "", None, "é"])) for i in range(500)]
    return made + [(900, "only here", "fr", "a"), (901, None, "fr", "b"), (902, "", "en", "silent"), (None, "bread " * 5000, "en", "hot")] + [made[5]] * 30


@pytest.mark.parametrize("held", [divergence.HELD, 5])
def test_values_equal_plain_counts(spark, rows, held, monkeypatch):
    """Also where tasks spill after each text."""
    monkeypatch.setattr(divergence, "HELD", held)
    monkeypatch.setattr(divergence, "STAYING", 30)
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, lang string, source string, value string")
    found = divergence.source_divergence(docs.repartition(6))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_without_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_shares_don_t_overflow():
    import numpy as np
    counts = np.array([10 ** 15, 3, 0])
    expected = [1 + 10 ** 9 * (int(c) + 2) // (10 ** 15 + 9) for c in counts]
    assert divergence._shares(counts, 10 ** 15 + 3, 3).tolist() == expected
