"""Short codes for vectors: each part of a vector is replaced by the nearest entry of its codebook.

The codebooks come from rounds of k-means over every part of every vector, in
whole numbers, so that the result is the same however the rows lie.  To spare
distances, each part keeps bounds from round to round (after Drake and
Hamerly): how far its own entry is at most, how far each of the next ``kept``
closest entries is at least, in ascending order, and one bound for all others.
When entries move, the bounds give way by as much.  Only where they no longer
decide are distances computed, in whole numbers, ties included.  ``kept``
shrinks to the greatest depth that a round has looked at.

Each round's table is written before the next one starts and removed after it.
A task adds up its rows for the new entries, and only these sums, whose number
is that of the codebooks' components, are brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.llm.common import discard, saved
from sitereg.session import run_dir
from sitereg.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are counted in parts of this.
SCALE = 4096
#: Larger whole numbers count as this; squared distances of long parts still fit 64 bits.
LARGEST = 2 ** 26
#: Bounds are single precision, so lower ones are taken down and upper ones up by this share.
MARGIN = 1e-6

Codebook = np.ndarray  # one row of whole numbers per entry


def _squared(x: np.ndarray, entries: Codebook) -> np.ndarray:
    """Squared distances, by row and entry."""
    found = np.empty((len(x), len(entries)), np.int64)
    for i, entry in enumerate(entries):
        away = x - entry
        found[:, i] = (away * away).sum(axis=1)
    return found


def _lower(distances: np.ndarray) -> np.ndarray:
    return np.sqrt(distances) * (1 - MARGIN)


class Bounds:
    """Of parts at one position: the closest entries, the own one first, and the bounds on their distances and on all others'."""

    def __init__(self, near: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.near, self.upper, self.lower = near, upper, lower

    @classmethod
    def searched(cls, x: np.ndarray, entries: Codebook, kept: int) -> Bounds:
        """From the distances to all entries."""
        squared = _squared(x, entries)
        order = np.argsort(squared, axis=1, kind="stable")  # of equal ones, the lower index
        squared = np.take_along_axis(squared, order, axis=1)
        beyond = _lower(squared[:, kept + 1:kept + 2]) if len(entries) > kept + 1 else np.full((len(x), 1), np.inf)
        return cls(order[:, :kept + 1].astype(np.uint8), np.sqrt(squared[:, 0]) * (1 + MARGIN),
                   np.hstack((_lower(squared[:, 1:kept + 1]), beyond)))

    def moved(self, by: np.ndarray, kept: int) -> Bounds:
        """After each entry moved ``by`` so much; keeps fewer entries, if ``kept`` is less than before."""
        lower = self.lower - np.hstack((by[self.near[:, 1:]], np.full((len(self.near), 1), by.max())))
        # an entry's bound holds for all after it too
        lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
        return Bounds(self.near[:, :kept + 1], self.upper + by[self.near[:, 0]], lower[:, :kept + 1])

    def put(self, rows: np.ndarray, other: Bounds) -> None:
        self.near[rows], self.upper[rows], self.lower[rows] = other.near, other.upper, other.lower

    def settled(self, x: np.ndarray, entries: Codebook) -> np.ndarray:
        """Make the first entry the nearest of all again; returns how deep each row had to look."""
        depth = np.zeros(len(x), np.int64)
        open_rows = np.flatnonzero(self.upper >= self.lower[:, 0])
        if len(open_rows):
            away = x[open_rows] - entries[self.near[open_rows, 0]]
            self.upper[open_rows] = np.sqrt((away * away).sum(axis=1)) * (1 + MARGIN)
            depth[open_rows] = (self.upper[open_rows, None] >= self.lower[open_rows]).sum(axis=1)
        kept = self.near.shape[1] - 1
        rows = np.flatnonzero((depth > 0) & (depth <= kept))
        if len(rows):  # one of the kept entries: those beyond are farther than the own one
            near = np.sort(self.near[rows], axis=1)
            away = x[rows, None] - entries[near]
            squared = (away * away).sum(axis=2)
            order = np.argsort(squared, axis=1, kind="stable")
            squared = np.take_along_axis(squared, order, axis=1)
            self.put(rows, Bounds(np.take_along_axis(near, order, axis=1), np.sqrt(squared[:, 0]) * (1 + MARGIN),
                                  np.hstack((_lower(squared[:, 1:]), self.lower[rows, -1:]))))
        rows = np.flatnonzero(depth > kept)
        if len(rows):
            self.put(rows, Bounds.searched(x[rows], entries, kept))
        return depth

    def packed(self) -> np.ndarray:
        """Bytes by row, with single-precision bounds that are never on the wrong side."""
        bounds = np.hstack((np.nextafter(self.upper[:, None].astype(np.float32), np.float32(np.inf)),
                            np.nextafter(self.lower.astype(np.float32), np.float32(-np.inf))))
        return np.hstack((self.near, bounds.view(np.uint8)))

    @classmethod
    def unpacked(cls, rows: np.ndarray, kept: int) -> Bounds:
        bounds = np.ascontiguousarray(rows[:, kept + 1:]).view(np.float32).astype(float)
        return cls(rows[:, :kept + 1].copy(), bounds[:, 0], bounds[:, 1:])


def _borders(length: int, parts: int) -> list[slice]:
    return [slice(length * i // parts, length * (i + 1) // parts) for i in range(parts)]


def _round(books: list[Codebook], moves: list[np.ndarray] | None, before: list[int], kept: list[int], last: bool) -> Callable:
    """One assignment of all parts; a task's last row holds its sums, counts and depths by part and entry."""
    length = sum(book.shape[1] for book in books)
    places = _borders(length, len(books))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        depths = np.zeros((len(books), len(books[0]) + 1), np.int64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(n, length)
            states, at, error = [], 0, np.zeros(n, np.int64)
            packed = None if moves is None else np.frombuffer(b"".join(batch.column("state").to_pylist()), np.uint8).reshape(n, -1)
            for j, (book, place) in enumerate(zip(books, places)):
                x = vectors[:, place]
                if packed is None:
                    bounds = Bounds.searched(x, book, kept[j])
                else:
                    size = before[j] + 1 + 4 * (before[j] + 2)
                    bounds = Bounds.unpacked(packed[:, at:at + size], before[j]).moved(moves[j], kept[j])
                    at += size
                    depths[j] += np.bincount(bounds.settled(x, book), minlength=depths.shape[1])
                own = bounds.near[:, 0]
                totals[j][:, 0] += np.bincount(own, minlength=len(book))
                for i in range(x.shape[1]):  # exact: a batch's sums are far below 2 ** 53
                    totals[j][:, i + 1] += np.bincount(own, x[:, i], len(book)).astype(np.int64)
                if last:
                    away = x - book[own]
                    error += (away * away).sum(axis=1)
                states.append(own[:, None] if last else bounds.packed())
            state = np.hstack(states)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.nulls(n, pa.list_(pa.int64())) if last else batch.column("vector"),
                 pa.array([row.tobytes() for row in state], pa.binary()), pa.array(error), pa.nulls(n, pa.list_(pa.int64()))],
                ["vec_id", "label", "vector", "state", "error", "sums"])
        if not last:
            sums = np.concatenate([*(t.ravel() for t in totals), depths.ravel()])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.nulls(1, pa.list_(pa.int64())), pa.nulls(1, pa.binary()),
                 pa.nulls(1, pa.int64()), pa.array([sums.tolist()], pa.list_(pa.int64()))], ["vec_id", "label", "vector", "state", "error", "sums"])

    return run


STATE = "vec_id long, label string, vector array<long>, state binary, error long, sums array<long>"


def whole_numbers(vector: str | Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    column = F.col(vector) if isinstance(vector, str) else vector
    column = column.cast("array<double>")
    usable = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    within = lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale)))
    return F.when(usable & (F.size(column) > 0), F.transform(column, within))


def _next_books(sums: np.ndarray, books: list[Codebook]) -> tuple[list[Codebook], np.ndarray]:
    """Each entry's mean part, rounded down, or the old entry where no part has it; and how often each depth was needed."""
    found, at = [], 0
    for book in books:
        size = len(book) * (book.shape[1] + 1)
        own = sums[at:at + size].reshape(len(book), -1)
        found.append(np.where(own[:, :1] > 0, own[:, 1:] // np.maximum(own[:, :1], 1), book))
        at += size
    return found, sums[at:].reshape(len(books), -1)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     vector: str = "embedding") -> tuple[DataFrame, list[Codebook]]:
    """``(vec_id, label, code, error)`` for ``vectors(vec_id, <vector>, label)``, and the codebooks, one per part.

    ``code`` is the index of each part's entry, a byte each; ``error`` the
    squared distance between the vector and what its code stands for, in
    ``1 / SCALE``.  Left out are vectors that are null, empty or hold null or
    non-finite components, and those of another length than the first one by
    vec_id.  Components beyond ±16,384 count as that.  Repeated rows count as
    often as they occur.  With fewer vectors than ``entries``, each is an entry;
    without any, the result is empty.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), whole_numbers(vector).alias("vector")).where(F.col("vector").isNotNull())
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).collect()
    length = len(first[0].vector) if first else parts
    rows = rows.where(F.size("vector") == length)
    start = np.array([r.vector for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()], np.int64).reshape(-1, length)
    books = [start[:, place] for place in _borders(length, parts)]
    if not len(start):
        return spark.createDataFrame([], "vec_id long, label string, code binary, error long"), books
    most = len(start) - 1
    kept = before = [min(most, max(1, entries // 4))] * parts
    state, moves, old = rows.select("*", F.lit(None).cast("binary").alias("state")), None, None
    for turn in range(rounds):
        path = run_dir(spark, f"codes-{turn}")
        state.mapInArrow(_round(books, moves, before, kept, False), STATE).write.parquet(path)
        table = spark.read.schema(STATE).parquet(path)
        sums = table.where(F.col("sums").isNotNull()).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
        new, depths = _next_books(np.array([row.n for row in sums], np.int64), books)
        moves = [np.sqrt(((a - b) ** 2).sum(axis=1)) * (1 + MARGIN) for a, b in zip(new, books)]
        before, books = kept, new
        if turn:  # the first round has looked at everything
            kept = [min(b, max(min(most, entries // 8), int(np.flatnonzero(d).max(initial=0)))) for b, d in zip(kept, depths)]
        if old:
            discard(spark, old)
        state, old = table.where(F.col("sums").isNull()), path
    coded = saved(state.mapInArrow(_round(books, moves, before, kept, True), STATE).select("vec_id", "label", F.col("state").alias("code"), "error"), "codes")
    if old:
        discard(spark, old)
    return coded, books


def vector_codes(vectors: DataFrame) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)``: codes in hexadecimal, and what they lose by vector and label."""
    coded, books = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    # one row per label, saved so that Spark knows its size
    by_label = saved(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with their errors."""
    return vector_codes(read_table(spark, folder, "embeddings"))
