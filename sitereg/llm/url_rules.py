"""Judge URLs by host and path rules held in a cascade of Bloom filters.

The filters answer exactly for every key of the corpus: the first holds the
listed keys, the second those other keys of the corpus that the first lets
through by mistake, the third the listed keys that the second then takes
back, and so on until no mistake is left.  The number of the first filter that
refuses a key tells on which side it is.  A URL is then judged by hashing
alone, without a join with the rules.

The corpus's keys are what its URLs can ask for: each host with its parent
domains, joined with each beginning of the path that is as long as some rule's.
Only those that pass the first filter are gathered; it is sized so that they
are no more than about the listed keys, however large the corpus.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.llm.common import per_text
from sitereg.sources.tables import read_table

#: Which sites to take and to leave: host and its subdomains, and how the path starts. The longest fitting rule holds.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


class Filter(NamedTuple):
    """A Bloom filter's bits, number of hash functions and seed."""

    bits: np.ndarray
    hashes: int
    seed: int

    @classmethod
    def of(cls, keys: list[str], wrong: float, seed: int) -> Filter:
        """A filter of ``keys`` that lets other keys through with probability ``wrong``."""
        hashes = max(1, round(-math.log2(wrong)))
        made = cls(np.zeros(max(64, math.ceil(1.45 * hashes * len(keys))), bool), hashes, seed)
        for key in keys:
            made.bits[made.places(key)] = True
        return made

    def places(self, key: str) -> list[int]:
        value = xxhash.xxh3_128_intdigest(key, self.seed)
        first, step = value & (1 << 64) - 1, value >> 64 | 1
        return [(first + i * step) % len(self.bits) for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[self.places(key)])


class Cascade:
    """Exact membership for all keys that it was built over."""

    def __init__(self, levels: list[Filter]):
        self.levels = levels

    def __contains__(self, key: str) -> bool:
        refused = next((i for i, level in enumerate(self.levels) if key not in level), len(self.levels))
        return refused % 2 == 1

    @classmethod
    def finish(cls, first: Filter, listed: list[str], mistaken: list[str]) -> Cascade:
        """Add levels to ``first``, a filter of ``listed``, until none of the ``mistaken`` keys passes for listed."""
        levels, inside, outside = [first], listed, mistaken
        while outside:
            levels.append(Filter.of(outside, 0.5, len(levels)))
            inside, outside = outside, [key for key in inside if key in levels[-1]]
        return cls(levels)


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and without ``://``."""
    column = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    part = lambda group: F.regexp_extract(column, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _keys(place: bytes, lengths: list[int], labels: int) -> list[str]:
    """What a URL, given as host and path, can ask for, longest first.

    That is the host and its parent domains of up to ``labels`` labels, as no
    rule has more, with each beginning of the path.
    """
    host, slash, path = place.decode("utf-8", "replace").partition("/")
    parts, path = host.rsplit(".", labels), slash + path
    hosts = [".".join(parts[i:]) for i in range(len(parts) > labels, len(parts))]
    return sorted({h + path[:n] for h in hosts for n in lengths if n <= len(path)}, key=lambda key: (-len(key), key))


def build_cascade(places: DataFrame, listed: list[str], lengths: list[int], labels: int) -> Cascade:
    """A cascade of ``listed`` keys over all that ``places(place)``, distinct hosts with paths, can ask for."""
    most = places.agg(F.sum(F.least(F.size(F.split("place", r"\.")), F.lit(labels))).alias("n")).first().n or 0
    first = Filter.of(listed, min(0.5, math.sqrt(0.5) * max(1, len(listed)) / max(1, most * len(lengths))), 0)
    known = set(listed)

    def mistakes(batch: pa.Array) -> pa.Array:
        return pa.array([[key for key in _keys(place, lengths, labels) if key in first and key not in known]
                         for place in batch.to_pylist()], pa.list_(pa.string()))

    passed = places.select(F.explode(per_text(mistakes, "array<string>", "place")).alias("key")).distinct()
    return Cascade.finish(first, listed, sorted(row.key for row in passed.collect()))  # about 0.7 per listed key


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``rules`` maps a host with the beginning of a path to a verdict.  A rule fits
    its host and all subdomains; the longest fitting one decides, and
    ``default`` where none fits.  A null url, or one without ``://``, has an empty
    host and path, which no rule fits.
    """
    host, path = url_parts("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    labels = max((rule.partition("/")[0].count(".") + 1 for rule in rules), default=1)
    # what follows the longest rule's path makes no difference, so that few distinct places are left to look at
    places = parts.select(F.concat("host", F.substring("path", 1, max(lengths, default=0))).alias("place")).distinct()
    cascades = {verdict: build_cascade(places, [rule for rule in rules if rules[rule] == verdict], lengths, labels)
                for verdict in sorted(set(rules.values()))}

    def judge(batch: pa.Array) -> pa.Array:
        found = []
        for place in batch.to_pylist():
            found.append(next(({"rule": key, "verdict": verdict} for key in _keys(place, lengths, labels) for verdict, listed in cascades.items()
                               if key in listed), {"rule": None, "verdict": default}))
        return pa.array(found, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    judged = per_text(judge, "struct<rule: string, verdict: string>", F.concat("host", "path"))
    return parts.select("page_id", "host", "path", judged.alias("_j")).select("page_id", "host", "path", "_j.rule", "_j.verdict")


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
