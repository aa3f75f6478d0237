"""Find benchmark passages in training documents by winnowed fingerprints.

A match is ``WINDOW`` consecutive words of an item, or a whole item that is
shorter.  Both sides hash every run of ``GRAM`` words and keep the smallest hash
of every ``WINDOW - GRAM + 1`` consecutive ones, so any shared window holds a
fingerprint that both sides kept.  Documents first drop the fingerprints that a
small bit table of the benchmark excludes; the rest, with the words around
them, are joined with the benchmark's, and each hit is extended word by word.
Only whole matches count, so equal hashes of different words do no harm.
Shorter items are found by hashes of their own length, all of which are kept.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.llm.common import per_text, saved
from sitereg.sources.tables import read_table

WINDOW = 13
GRAM = 5
#: Bits of the benchmark's table: 1 MB, whatever the benchmark's size. More items only let more candidates through.
TABLE_BITS = 23
MARKED = """struct<n_words: bigint, marks: array<struct<print: bigint, at: bigint, size: int,
    before: array<string>, after: array<string>>>>"""

_PIECE = 1 << 20
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_between = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]").search
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of a lower-cased text, worked out piece by piece."""
    found, at = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)]], 0
    while at < len(text):
        cut = _between(text, min(at + _PIECE, len(text)))
        end = cut.start() if cut else len(text)
        data = np.frombuffer(text, np.uint8, end - at, at)
        inside = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            first = starts[0]
            place = np.arange(first, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
            values = np.where(inside, data, 0)[first:] * _POWERS[place & 255]
            found.append([starts + at, ends + at, np.add.reduceat(values, starts - first)])
        at = end
    return tuple(np.concatenate(x) for x in zip(*found))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes."""
    n = max(0, len(words) - size + 1)
    hashes = np.full(n, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ words[i:i + n]) * _MIX
        hashes ^= hashes >> np.uint64(32)
    return hashes


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the hashes that are the smallest of some ``window`` consecutive ones (equal ones all count)."""
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    least = hashes[:n]
    for i in range(1, window):
        least = np.minimum(least, hashes[i:i + n])
    kept = np.zeros(len(hashes), bool)
    for i in range(window):
        kept[i:i + n] |= hashes[i:i + n] == least
    return np.flatnonzero(kept)


def marks(text: bytes | None, spans: list[int], table: np.ndarray | None = None) -> tuple[int, list[tuple]]:
    """The number of words, and the fingerprints with their surroundings that ``table`` lets through.

    ``spans`` are the match lengths to look for: ``WINDOW``, and those of shorter items.
    """
    text = (text or b"").lower()
    starts, ends, words = word_places(text)
    found = []
    for span in spans:
        gram = GRAM if span == WINDOW else span
        hashes = gram_hashes(words, gram)
        places = winnow(hashes, span - gram + 1)
        if table is not None:
            slots = hashes[places] >> np.uint64(64 - TABLE_BITS)
            places = places[(table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)]
        for p in places.tolist():
            low = max(0, p - span + gram)
            around = [text[a:b].decode("utf-8", "replace") for a, b in zip(starts[low:p + span], ends[low:p + span])]
            found.append((int(hashes[p].view(np.int64)), p, span, around[:p - low][::-1], around[p - low:]))
    return len(words), found


def _marked(text: str | Column, spans: list[int] | None, table: np.ndarray | None = None) -> Column:
    """``struct(n_words, marks)`` of each text; without ``spans``, a text's own length or ``WINDOW`` is the match length."""
    mark = pa.struct([("print", pa.int64()), ("at", pa.int64()), ("size", pa.int32()),
                      ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])
    kind = pa.struct([("n_words", pa.int64()), ("marks", pa.list_(mark))])
    names = [field.name for field in mark]

    def batch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            own = spans if spans is not None else [min(WINDOW, len(word_places((text or b"").lower())[0]))]
            n, found = marks(text, [span for span in own if span], table)
            rows.append({"n_words": n, "marks": [dict(zip(names, x)) for x in found]})
        return pa.array(rows, kind)

    return per_text(batch, MARKED, text)


def _same_words(a: str, b: str) -> Column:
    """How many words two lists have in common from their start on."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(a), F.size(b)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(documents, hits)``: every row of ``docs(doc_id, text)`` with a number ``row``, its text's MD5 digest and count of words,
    and the stretches of words, ``start`` to before ``end``, that row ``row`` shares with item ``item_id``.

    A text without words, and an item without words, has no hits.  Items with
    the same text are all found.
    """
    items = saved(benchmark.select("item_id", _marked("text", None).alias("_m"))
                  .select("item_id", F.explode("_m.marks").alias("_i")).select("item_id", "_i.*"), "benchmark-marks")
    spans = sorted(row.size for row in items.select("size").distinct().collect())  # at most WINDOW rows
    slot = F.shiftrightunsigned("print", 64 - TABLE_BITS)
    words = items.groupBy(F.shiftrightunsigned(slot, 6).alias("word")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")).collect()
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    for row in words:  # at most as many rows as the table has words
        table[row.word] = row.bits
    scanned = saved(docs.select("doc_id", F.md5("text").alias("digest"), _marked("text", spans, table.view(np.uint64)).alias("_m"))
                    .select(F.monotonically_increasing_id().alias("row"), "doc_id", "digest", "_m.n_words", "_m.marks"), "document-marks")
    found = scanned.select("row", F.explode("marks").alias("_d")).select("row", "_d.*").alias("d") \
        .join(items.alias("i"), ["print", "size"]) \
        .select("row", "item_id", "size", F.col("d.at").alias("at"), _same_words("d.before", "i.before").alias("left"),
                _same_words("d.after", "i.after").alias("right"))
    hits = found.where(F.col("left") + F.col("right") >= F.col("size")) \
        .select("row", "item_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))
    return scanned.drop("marks"), hits


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: its words, those inside a shared passage, and the items shared with.

    A document is contaminated when hit words make up at least a twentieth of it.
    """
    rows, hits = benchmark_hits(docs, benchmark)
    # stretches in order; each adds the words beyond the end of those before it
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda s, x: F.struct((s.n + F.greatest(F.lit(0), x.end - F.greatest(x.start, s.reach))).alias("n"),
                              F.greatest(x.end, s.reach).alias("reach")))
    per_row = hits.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item_id").alias("items")) \
        .select("row", covered.n.alias("n_hit"), F.array_sort(F.col("items").cast("array<string>")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(per_row, "row", "left").select(
        "doc_id", "digest", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose texts are contaminated."""
    # stored, so that Spark knows its size and shuffles no texts while it is small
    spoiled = saved(contamination(docs, benchmark).where("contaminated").select(F.col("digest").alias("_digest")).distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("_row"), F.md5("text").alias("_digest"))
    return rows.join(spoiled, "_digest", "left_anti").select("_row.*")


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages, from how many items, and whether that spoils it for training."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
