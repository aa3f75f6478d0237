"""Near copies by SimHash fingerprints, compared bit by bit for whole blocks at a time.

A document's 64-bit fingerprint keeps, per bit, the majority of its shingles'
hashes.  Fingerprints within ``radius`` bits are linked.  Such a pair agrees in
at least one of ``radius + 1`` bands of bits, so only fingerprints that share a
band meet.  Blocks of them are stored as bit planes: one 64-bit word holds the
same bit of 64 fingerprints, and a word operation updates 64 distances.  The
distances are kept in carry-save counters that start so that they overflow just
above the radius; a word whose distances have all overflowed is abandoned.

Exact copies count as one fingerprint, a band's value that very many
fingerprints share is dealt over several blocks, and a block gives only the
links that hold its groups together, at most one per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.llm.common import per_text, saved
from sitereg.operators.components import connected_components
from sitereg.sources.tables import read_table

BITS = 64
#: Fingerprints in a block, about.
BLOCK = 2048
#: After so many bit planes most words of unrelated fingerprints can be abandoned.
FIRST_LOOK = 24


def fingerprint(text: bytes | None, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of a text's word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()  # of bytes: A-Z alone change, and ASCII white space alone separates
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column, shingle: int = 4) -> Column:
    """``bigint``: the fingerprint's 64 bits of each text; a null text counts as empty."""

    def batch(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(text, shingle) for text in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return per_text(batch, "bigint", text)


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of a block's fingerprints lie within ``radius`` bits of each other.

    Returned as words: in row ``i``, bit ``j`` of word ``w`` tells that
    fingerprints ``i`` and ``64 * w + j`` are near.  Words of zeros are left out.
    """
    n, words = len(prints), -(-len(prints) // 64)
    bits = np.zeros((words * 64, BITS), np.uint8)
    bits[:n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    flips = np.uint64(0) - bits[:n].T.astype(np.uint64)  # all ones where the row's own bit is set
    row, word = (x.ravel() for x in np.mgrid[:n, :words])
    # what can't count: a fingerprint itself, and the places after the last one
    over = np.zeros((n, words), np.uint64)
    own = np.arange(n)
    over[own, own // 64] = np.uint64(1) << (own % 64).astype(np.uint64)
    if n % 64:
        over[:, -1] |= ~np.uint64(0) << np.uint64(n % 64)
    over = over.ravel()
    size = radius.bit_length()
    counters = [np.full(len(row), ~np.uint64(0) if (2 ** size - 1 - radius) >> i & 1 else np.uint64(0)) for i in range(size)]
    for bit in range(0, BITS, 2):
        a, b = (planes[i][word] ^ flips[i][row] for i in (bit, bit + 1))
        if counters:
            half = counters[0] ^ a
            carry = counters[0] & a | half & b
            counters[0] = half ^ b
            for i in range(1, size):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            over |= carry
        else:
            over |= a | b
        if bit + 2 >= FIRST_LOOK and bit % 8 == 6:
            keep = np.flatnonzero(~over)
            row, word, over, counters = row[keep], word[keep], over[keep], [c[keep] for c in counters]
    return row, word, ~over


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of near fingerprints of a block: each member and the group's smallest."""
    row, word, near = near_pairs(prints, radius)
    keep = near != 0
    row, word, near = row[keep], word[keep], near[keep]
    linked = np.unique(row)
    table = np.zeros((len(linked), -(-len(prints) // 64)), "<u8")
    table[np.searchsorted(linked, row), word] = near
    place = {int(r): i for i, r in enumerate(linked)}
    left, members, roots = np.ones(len(prints), bool), [], []
    for start in linked.tolist():
        if not left[start]:
            continue
        left[start], group, reach = False, [start], [start]
        while len(reach):
            union = np.bitwise_or.reduce(table[[place[r] for r in reach]], axis=0)
            found = np.unpackbits(union.view(np.uint8), bitorder="little", count=len(prints)).astype(bool) & left
            reach = np.flatnonzero(found).tolist()
            left[reach] = False
            group += reach
        smallest = prints[group].min()
        members.append(prints[group][prints[group] != smallest])
        roots.append(np.full(len(members[-1]), smallest))
    return (np.concatenate(members), np.concatenate(roots)) if members else (prints[:0], prints[:0])


def _bands(print_: Column, radius: int) -> Column:
    """A key for each of ``radius + 1`` bands of bits: the band's number and value."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(print_, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("value"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """``(u, v)`` links that join all of ``prints(fingerprint)``, which are distinct, within ``radius`` bits."""
    if not 0 <= radius < BITS // 8:
        raise ValueError("the radius must be under 8 bits")
    keyed = prints.select("fingerprint", F.explode(_bands(F.col("fingerprint"), radius)).alias("key"))
    # bands have 2**13 values each at radius 4, so there are at most some 41,000 of these, however many documents
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK) \
        .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    parts, own = F.coalesce("parts", F.lit(1)), F.col("own")
    dealt = keyed.join(F.broadcast(large) if radius >= 4 else large, "key", "left") \
        .select("fingerprint", "key", parts.alias("parts"), F.pmod(F.xxhash64("fingerprint"), parts).cast("int").alias("own")) \
        .select("fingerprint", "key", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")) \
        .select("fingerprint", F.struct("key", F.least(own, "other").alias("a"), F.greatest(own, "other").alias("b")).alias("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares blocks; blocks with few fingerprints are compared together."""
        waiting, size, open_block = [], 0, None

        def links(found: list[np.ndarray]) -> pa.RecordBatch:
            u, v = spanning_links(np.unique(np.concatenate(found)).view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

        for batch in batches:
            blocks, values = batch.column("block").to_numpy(), batch.column("fingerprint").to_numpy()
            for part in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1):
                if len(part) and blocks[part[0]] != open_block:
                    if size >= BLOCK:
                        yield links(waiting)
                        waiting, size = [], 0
                    open_block = blocks[part[0]]
                waiting.append(values[part])
                size += len(part)
        if waiting:
            yield links(waiting)

    placed = dealt.select("fingerprint", F.xxhash64("block").alias("block")).repartition("block").sortWithinPartitions("block")
    return placed.mapInArrow(compare, "u long, v long")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Every row's doc_id, fingerprint and text digest; and each fingerprint's ``component``, a fingerprint too."""
    marked = saved(docs.select("doc_id", fingerprints("text", shingle).alias("fingerprint"), F.md5("text").alias("digest")),
                   "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), radius)) \
        .select(F.col("node").alias("fingerprint"), "component")
    return marked, saved(prints.join(roots, "fingerprint", "left")
                         .withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")


def near_copy_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id of the documents reachable over
    links.  Texts without words share fingerprint 0 and are linked like others;
    rows without a doc_id take part in links, but don't name a group (a group
    of such rows alone has a null component_id).
    """
    marked, prints = _grouped(docs, shingle, radius)
    first = prints.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = prints.join(first, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest doc_id, null counting as the largest."""
    marked, prints = _grouped(docs, shingle, radius)
    # fingerprints first, so that a very large group of copies is small before it meets others
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.coalesce("digest", F.lit("")).alias("digest"))
    chosen = marked.groupBy("fingerprint").agg(F.min(row).alias("row")).join(prints, "fingerprint") \
        .groupBy("component").agg(F.min("row").alias("row")).select(F.col("row.doc_id").alias("_id"), F.col("row.digest").alias("_digest"))
    # rows that go, and chosen ones that are there more than once
    listed = marked.groupBy("doc_id", F.coalesce("digest", F.lit("")).alias("digest")).count()
    others = saved(listed.join(chosen.withColumn("chosen", F.lit(True)), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
                   .where(F.col("chosen").isNull() | (F.col("count") > 1)).select("doc_id", "digest", F.col("chosen").isNotNull().alias("chosen")), "near-copies")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.coalesce(F.md5("text"), F.lit("")).alias("_digest"))

    def match(listed: DataFrame, how: str) -> DataFrame:
        # these rows grow with the documents, so both are shuffled, never broadcast: each text moves once, whatever the size
        return rows.join(listed.hint("merge"), rows["_id"].eqNullSafe(listed["doc_id"]) & (rows["_digest"] == listed["digest"]), how)

    kept, repeated = match(others, "left_anti"), others.where("chosen")
    if not repeated.isEmpty():
        kept = kept.unionByName(match(repeated, "left_semi").dropDuplicates(["_id", "_digest"]))
    return kept.select("_row.*")


def near_copy_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal digits, and the group of near copies that it belongs to."""
    return near_copy_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
