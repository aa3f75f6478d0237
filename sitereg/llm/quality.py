"""A quality score from a convolutional network over a document's bytes, in numpy.

Filters slide over overlapping chunks that cover the whole text; each chunk keeps
every filter's strongest answer, a small layer reads these, and the mean over
all chunks gives one probability.  The first layer needs no arithmetic on
characters: a table has each filter's weight for each byte at each place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitereg.llm.common import fold, per_text, saved
from sitereg.sources.tables import read_table

CHUNK, OVERLAP = 128, 32
FILTERS, WIDTH, STRIDE, LAYER = 24, 8, 2, 16
#: The network is fitted on so many labelled documents at most, each of them whole.  They have at most so many
#: bytes together, and longer documents than the last number aren't among them.
FITTED_DOCUMENTS, FITTED_BYTES, FITTED_LENGTH = 6000, 40 << 20, 1 << 20
PASSES, RATE = 14, 0.004
#: From this score on a document counts as good.
GOOD = 0.3

Network = dict[str, np.ndarray]


def chunks(text: bytes) -> np.ndarray:
    """All of a text in overlapping rows of bytes; the last row ends with the text, a short text is filled with zeros."""
    data = np.frombuffer(text.ljust(CHUNK, b"\0"), np.uint8)
    starts = np.append(np.arange(0, len(data) - CHUNK, CHUNK - OVERLAP), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


def _pooled(network: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer in each chunk, and where it is."""
    answers = 0
    for k in range(WIDTH):
        answers = answers + network["filters"][k][rows[:, k:CHUNK - WIDTH + k + 1:STRIDE]]
    place = answers.argmax(axis=1)
    return np.take_along_axis(answers, place[:, None], axis=1)[:, 0] + network["filter_bias"], place


def _probability(network: Network, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, tuple]:
    """For texts with ``sizes`` chunks each, their probabilities of being good."""
    pooled, place = _pooled(network, rows)
    first = np.maximum(pooled, 0)
    second = np.maximum(first @ network["layer"] + network["layer_bias"], 0)
    mean = np.add.reduceat(second, np.cumsum(sizes) - sizes) / sizes[:, None]
    return 1 / (1 + np.exp(-(mean @ network["last"] + network["last_bias"]))), (place, first, second, mean)


def fit(samples: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> Network:
    """Fit the network to documents' chunks and 0/1 labels by Adam on the log loss."""
    draw = np.random.default_rng(seed)
    network = {"filters": draw.normal(0, 0.15, (WIDTH, 256, FILTERS)), "filter_bias": np.zeros(FILTERS),
               "layer": draw.normal(0, 0.2, (FILTERS, LAYER)), "layer_bias": np.zeros(LAYER),
               "last": draw.normal(0, 0.2, LAYER), "last_bias": np.zeros(1)}
    network = {name: values.astype(np.float32) for name, values in network.items()}
    means, squares = ({name: np.zeros_like(v) for name, v in network.items()} for _ in range(2))
    step = 0
    for _ in range(PASSES):
        for batch in np.array_split(draw.permutation(len(samples)), max(1, len(samples) // 48)):
            if not len(batch):
                continue
            rows, sizes = np.concatenate([samples[i] for i in batch]), np.array([len(samples[i]) for i in batch])
            found, (place, first, second, mean) = _probability(network, rows, sizes)
            wrong = ((found - labels[batch]) / len(batch)).astype(np.float32)
            back = np.repeat(wrong / sizes, sizes)[:, None] * network["last"] * (second > 0)
            slopes = {"last": mean.T @ wrong, "last_bias": wrong.sum(keepdims=True), "layer": first.T @ back, "layer_bias": back.sum(axis=0)}
            back = back @ network["layer"].T * (first > 0)
            slopes["filter_bias"] = back.sum(axis=0)
            # only the strongest place of each filter has a slope
            slopes["filters"] = np.stack([np.bincount(
                (np.take_along_axis(rows, place * STRIDE + k, axis=1).astype(np.int64) * FILTERS + np.arange(FILTERS)).ravel(),
                back.ravel(), 256 * FILTERS).reshape(256, FILTERS) for k in range(WIDTH)])
            step += 1
            for name, slope in slopes.items():
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.01 * (slope ** 2 - squares[name])
                change = means[name] / (1 - 0.9 ** step) / (np.sqrt(squares[name] / (1 - 0.99 ** step)) + 1e-7)
                network[name] -= (RATE * change).astype(np.float32)
    return network


def learn_quality(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit on whole texts of ``docs(doc_id, text)`` with ``labels(doc_id, quality)``.

    The sample is bounded by ``FITTED_DOCUMENTS``, ``FITTED_BYTES`` and
    ``FITTED_LENGTH`` and chosen by a hash of the doc_id.  Of several labels
    for one doc_id the greatest counts, of several texts the first in order.
    Without labelled texts the network stays as it was drawn, and its scores
    mean nothing.
    """
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_DOCUMENTS)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sample = saved(docs.select("doc_id", text.alias("text")).where(F.octet_length("text") <= FITTED_LENGTH).join(F.broadcast(chosen), "doc_id")
                   .groupBy("doc_id", "quality").agg(F.min("text").alias("text")), "quality-sample")
    # at most FITTED_DOCUMENTS rows, so one task can add up their sizes
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitted = sample.withColumn("so_far", so_far).where(F.col("so_far") <= FITTED_BYTES).orderBy("doc_id").toPandas()
    return fit([chunks(text) for text in fitted.text], fitted.quality.to_numpy(np.float32))


def quality_score(text: str | Column, network: Network) -> Column:
    """``double``: the probability that each whole text is good; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            rows, total = chunks(text or b""), 0
            for i in range(0, len(rows), 512):
                first = np.maximum(_pooled(network, rows[i:i + 512])[0], 0)
                total = total + np.maximum(first @ network["layer"] + network["layer_bias"], 0).sum(axis=0, dtype=np.float64)
            found.append(float(1 / (1 + np.exp(-(total / len(rows) @ network["last"] + network["last_bias"][0])))))
        return pa.array(found, pa.float64())

    return per_text(score, "double", text)


def learned_from(docs: DataFrame, labels: DataFrame) -> Network:
    """A network fitted on four of five folds of the labels; the fifth stays for measuring."""
    return learn_quality(docs, labels.where(fold("doc_id", 5) != 0))


def of_good_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with a score of ``GOOD`` or more."""
    rows = docs.select(F.struct("*").alias("_row"), quality_score("text", network).alias("_score"))
    return rows.where(F.col("_score") >= GOOD).select("_row.*")


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to train on."""
    docs = read_table(spark, folder, "documents")
    network = learned_from(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), quality_score("text", network).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
