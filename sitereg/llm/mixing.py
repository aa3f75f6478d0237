"""Mix the documents of several sources to target weights, each document whole and a bounded number of times.

A source's target sets how often each of its documents is wanted, as a number
with a fraction: the whole part is sure, and the fraction is settled by pivotal
rounding.  Two documents with open fractions meet, and words move at random
from one to the other, just as likely up as down on average, until one of them
is taken whole or not at all; the other goes on.  So the source's words stay
what they were, and at last one document is left, which is rounded to the
nearer side: a source misses its target by at most half a document.

The documents are dealt into leaves of a tree by a hash.  In every leaf each
source is reduced to one open document; these meet in the next level's nodes,
until one node is left.  Large documents meet first, so that the last one left
is a small one, as a rule.  Leaves, order and chance all follow from hashes of
the rows, so another run or another layout of the table gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.llm.common import saved
from sitereg.operators.numbering import number_rows
from sitereg.sources.tables import read_table

#: Weights of the sources in order, over and over.
WEIGHTS = (3, 1, 2)
#: Words of the mix, as a share of all words.
SHARE = 1.5
#: No document is taken more often.
MOST_COPIES = 2
#: Documents of a leaf, about, and how many nodes meet in one of the next level.
LEAF, FAN_IN = 4096, 64
WORD = "[^\\x20\\x09-\\x0D]+"
#: A document on its way through the tree: ``want`` words of it, out of none and all of its ``size``.
OPEN = "doc_id long, place long, node long, hash long, size long, want double"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``(place, source, source_size, target)`` from ``sizes(source, size)``: how many words each source gives.

    The sources, in order with null last, have the ``weights`` over and over
    and share ``share`` times all words.  A target stops at ``most_copies``
    times its source's size; what is over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    numbered = number_rows(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("place") - 1, len(weights)) + 1).cast("int"))
    limit = F.col("source_size") * most_copies
    table = saved(numbered.select("place", "source", "source_size", weight.alias("weight"), limit.cast("double").alias("limit")), "mix-sources")
    wanted = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    level, stopped = 0.0, -1
    while True:  # each turn raises the level, and stops at least one source more
        at_limit = F.col("limit") <= F.lit(level) * F.col("weight")
        found = table.agg(F.sum(F.when(at_limit, F.col("limit")).otherwise(0)).alias("given"), F.count(F.when(at_limit, 1)).alias("n"),
                          F.sum(F.when(~at_limit, F.col("weight"))).alias("open")).first()
        if found.n == stopped or not found.open:
            break
        stopped, level = found.n, (wanted - found.given) / found.open
    return table.select("place", "source", "source_size", F.least("limit", F.lit(level) * F.col("weight")).alias("target"))


@dataclass(slots=True)
class Open:
    """A document of which neither none nor all is wanted yet."""

    doc_id: int | None
    place: int
    node: int
    hash: int
    size: int
    want: float


def meet(one: Open, other: Open, chance: float) -> None:
    """Move words between two documents until one is wanted whole or not at all.

    With a ``chance`` that is even between 0 and 1, both keep on average what they had.
    """
    up, down = min(one.size - one.want, other.want), min(one.want, other.size - other.want)
    if chance * (up + down) < down:
        one, other, down = other, one, up  # words go from the second to the first
    full = other.size - other.want <= down
    # set, not summed up, so that a settled document is settled exactly
    one.want, other.want = (0.0 if one.want <= down else one.want - down), (float(other.size) if full else other.want + down)


def settle(documents: Iterable[Open], level: int) -> Iterator[Open]:
    """Pivotal rounding: at most one document of each run of equal ``(node, place)`` is left open."""
    left = None
    for document in documents:
        if left is not None and (left.node, left.place) != (document.node, document.place):
            yield left
            left = None
        if left is None:
            left = document
            continue
        # 53 bits of a multiplied hash, other ones on each level
        meet(left, document, ((document.hash * (0x9E3779B97F4A7C15 + 2 * level) & (1 << 64) - 1) >> 11) / 2 ** 53)
        met, left = (left, document), None
        for one in met:
            if 0 < one.want < one.size:
                left = one
            else:
                yield one
    if left is not None:
        yield left


def _level(level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (Open(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        settled = settle(documents, level)
        while rows := [(d.doc_id, d.place, d.node, d.hash, d.size, d.want) for d, _ in zip(settled, range(10_000))]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if i == 5 else pa.int64()) for i, c in enumerate(zip(*rows))],
                                             ["doc_id", "place", "node", "hash", "size", "want"])

    return run


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for each row of ``docs(doc_id, text, source)``.

    ``size`` is the text's number of words (null: 0), ``taken`` how many words
    the mix takes, which is the size times a whole number up to
    ``most_copies``.  Null is a source of its own.  Repeated rows and rows
    without a doc_id are documents like any other.
    """
    read = saved(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                             F.xxhash64("doc_id", "text").alias("hash")), "mix-sizes")
    targets = saved(source_targets(read, weights, share, most_copies), "mix-targets")
    # one row per source: joined by shuffle where the list is long, and skewed sources are split then
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    placed = read.join(targets.withColumnRenamed("source", "of"), read.source.eqNullSafe(F.col("of"))) \
        .select("doc_id", "place", "hash", "size", F.floor(copies).alias("sure"), ((copies - F.floor(copies)) * F.col("size")).alias("want"))
    is_open = (F.col("want") > 0) & (F.col("want") < F.col("size"))
    nodes = max(1, -(-read.count() // LEAF))
    open_ones = placed.where(is_open).withColumn("node", F.pmod("hash", F.lit(nodes)))
    done, level = placed.where(~is_open).select("doc_id", "place", "size", F.lit(0.0).alias("want")), 0
    while True:
        dealt = open_ones.select("doc_id", "place", "node", "hash", "size", "want").repartition("node", "place") \
            .sortWithinPartitions("node", "place", F.desc("size"), "hash", "doc_id", "want")
        settled = saved(dealt.mapInArrow(_level(level), OPEN), f"mix-level-{level}")
        if nodes == 1:
            break
        done = done.unionByName(settled.where(~is_open).select("doc_id", "place", "size", "want"))
        nodes, level = -(-nodes // FAN_IN), level + 1
        open_ones = settled.where(is_open).withColumn("node", F.floor(F.col("node") / FAN_IN))
    done = done.unionByName(settled.select("doc_id", "place", "size", "want"))
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)) + F.when(F.col("want") * 2 > F.col("size"), 1).otherwise(0)
    return done.join(targets, "place").select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix of all sources that holds half as many words again."""
    return mix_sources(read_table(spark, folder, "documents"))
