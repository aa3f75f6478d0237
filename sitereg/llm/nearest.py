"""Nearest vectors by inner product, with query-centred collision counting.

The vectors are dealt into blocks of about equal lengths.  A block keeps, for each of ``PROJECTIONS``
random directions, its vectors' projections in sorted order.  A query opens a
window around its own projection in each array and widens all of them step by
step (virtual rehashing); a vector that lies in enough windows is a candidate,
and once a block has given enough of them, they are verified by their exact
inner product with the query.

One more coordinate gives all vectors of a block the same length, so that the
nearest vectors are those with the largest inner product, whatever the lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitereg.llm.common import saved
from sitereg.sources.tables import read_table

#: Vectors in a block, and queries that travel together, about.
BLOCK = 8192
PROJECTIONS = 80
#: Share of the windows that a candidate lies in, and share of a block that is verified at least for each query
#: (and never under 30 times the vectors asked for).
COLLISIONS = 0.7
VERIFIED = 0.15
#: How much longer than its shortest vector a block's longest may be: fewer collisions tell near vectors apart where lengths differ.
ALIKE = 1.1
#: The windows' edges around a query's projection, for vectors of length 1, step by step; the last take in everything.
WIDTHS = np.array([[-1.0], [1.0]]) * np.array([*(0.9 * 1.12 ** np.arange(12)), 1e9])


class CollisionIndex:
    """The sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors ** 2).sum(axis=1)
        self.length = np.sqrt(squares.max())
        level = np.concatenate((vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]), axis=1) / self.length
        self.directions = np.random.default_rng(7).standard_normal((level.shape[1], PROJECTIONS))
        projected = (level @ self.directions).T
        order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, order, axis=1)
        # each vector's place in the sorted arrays, so that one comparison tells whether it lies in a window
        self.places = np.argsort(order, axis=1).astype(np.uint16 if len(ids) < 1 << 16 else np.uint32)

    def _colliding(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Places of the vectors that lie in enough of the windows."""
        inside = (self.places - low[:, None] < (high - low)[:, None]).view(np.uint8)
        return np.flatnonzero(np.add.reduce(inside, axis=0, dtype=np.uint8) >= COLLISIONS * PROJECTIONS)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and inner products of the ``k`` best candidates but itself, best first."""
        centres = queries / np.sqrt((queries ** 2).sum(axis=1))[:, None] @ self.directions[:-1]
        # where each query's windows begin and end in each sorted array, for one width after another
        windows = np.array([np.searchsorted(line, c[:, None, None] + WIDTHS) for line, c in zip(self.sorted, centres.T)],
                           self.places.dtype)
        enough = min(len(self.ids), max(30 * k, int(VERIFIED * len(self.ids))))
        step = 0
        for query_id, query, own in zip(query_ids, queries, windows.transpose(1, 3, 2, 0)):
            # the narrowest windows with enough candidates, looked for from the last query's width on
            found = self._colliding(*own[step])
            if len(found) >= enough:
                while step and len(fewer := self._colliding(*own[step - 1])) >= enough:
                    step, found = step - 1, fewer
            while len(found) < enough:
                step += 1
                found = self._colliding(*own[step])
            found = found[self.ids[found] != query_id]
            # row by row, so that equal vectors have equal products
            scores = (self.vectors[found] * query).sum(axis=1)
            best = np.lexsort((self.ids[found], -scores))[:k]
            yield self.ids[found[best]], scores[best]


def _packed(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` and dimension with its ids and vectors; ``rows`` has about ``BLOCK`` rows for each."""
    return rows.groupBy(key, "dim").agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows")) \
        .select(key, "dim", F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("numbers"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors found with the largest inner product with each query.

    Both tables are ``(vec_id, embedding)``.  Equal scores go to the smaller
    vec_id.  Rows that are null, zero, or hold a null or non-finite number
    take no part; vectors meet only vectors of their own dimension; repeated
    rows count once, and a query never finds its own vec_id.
    """
    def usable(rows: DataFrame) -> DataFrame:
        numbers = F.col("embedding").cast("array<double>")
        odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & ~odd & F.exists(numbers, lambda x: x != 0)) \
            .select("vec_id", numbers.alias("vector"), F.size(numbers).alias("dim")).distinct()

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    level = F.round(F.log(F.greatest(F.least(square, F.lit(1e308)), F.lit(1e-308))) / (2 * np.log(ALIKE))).cast("int")
    rows, asked = saved(usable(vectors).withColumn("level", level), "vectors"), usable(queries)
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), parts).cast("int")
    # each level of length has blocks of its own: the first one's number, and how many
    blocks, own = 0, []
    for row in rows.groupBy("level").count().orderBy("level").collect():
        parts = -(-row["count"] // BLOCK)
        own += [F.lit(row.level), F.struct(F.lit(blocks).alias("first"), F.lit(parts).alias("parts"))]
        blocks += parts
    place = F.create_map(*own)[F.col("level")] if own else F.struct(F.lit(0).alias("first"), F.lit(1).alias("parts"))
    stored = _packed(rows.withColumn("place", place).withColumn("block", F.col("place.first") + dealt(F.col("place.parts"))), "block")
    groups = max(1, -(-asked.count() // BLOCK))
    sent = _packed(asked.withColumn("part", dealt(F.lit(groups))), "part") \
        .select("dim", F.col("ids").alias("query_ids"), F.col("numbers").alias("queries"),
                F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block, dim, ids, numbers, query_ids, queries = (batch.column(c)[i] for c in range(6))
                if last != (block.as_py(), dim.as_py()):
                    last = block.as_py(), dim.as_py()
                    index = CollisionIndex(ids.values.to_numpy(), numbers.values.to_numpy().reshape(-1, last[1]))
                every, several = query_ids.values.to_numpy(), queries.values.to_numpy().reshape(-1, last[1])
                for at in range(0, len(every), 256):
                    asked_ids = every[at:at + 256]
                    found = list(index.search(asked_ids, several[at:at + 256], k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(asked_ids, [len(ids) for ids, _ in found])), pa.array(np.concatenate([ids for ids, _ in found])),
                         pa.array(np.concatenate([scores for _, scores in found]))], ["query_id", "vec_id", "score"])

    pairs = stored.join(sent, ["block", "dim"]).select("block", "dim", "ids", "numbers", "query_ids", "queries")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
