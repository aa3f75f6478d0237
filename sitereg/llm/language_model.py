"""Score whole documents with a recurrent language model that is learned from the corpus.

Words that are frequent have an id of their own; the others share ids by their
ending, and within such a group a word's probability follows its count, with a
share for words never seen.  Word counts cover all training texts.  The network
starts from a short pass over a few documents; then every task goes over its
own share of all training texts, and the results are averaged by length.

Counts of the most frequent words travel with the tasks, up to a fixed number;
the rest, however many, are joined by word.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.llm import gru
from sitereg.llm.common import distinct_words, fold, saved
from sitereg.sources.tables import read_table

#: Groups of words by ending, with ids after the end of a text.
ENDINGS = 128
#: Words whose counts travel with the tasks, some 10 MB.
CARRIED = 100_000
#: Documents of the first short pass, and the step sizes of both passes.
FIRST_DOCUMENTS = 2000
FIRST_RATE, RATE = 0.1, 0.03
#: Tasks' weights averaged at once, and scored rows handed on together.
MERGED, ROWS = 64, 500
#: Words that a task counts before it hands its counts on.
HELD = 400_000
#: Stands for the end of a text among the words, none of which is empty.
END_WORD = b""
# A-Z in lower case, and a space for all white space
_TABLE = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _texts(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """A batch's normalised texts, about 8 MB at a time."""
    held, size = [], 0
    for text in batch.column("text"):
        held.append((text.as_py() or b"").translate(_TABLE))
        size += len(held[-1])
        if size > 8 << 20:
            yield held
            held, size = [], 0
    if held:
        yield held


def _words(texts: list[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """Distinct words, and each text's words as places among them; a text ends with the end word."""
    distinct, codes, bounds = distinct_words([text + b"  " for text in texts])
    end = distinct.index(END_WORD)
    real = codes != end
    ends = np.concatenate(([0], np.cumsum(real)))[bounds]
    words = codes[real]
    return distinct, [np.append(words[a:b], end) for a, b in zip(ends, ends[1:])]


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all of ``docs(text)``, with the end of each text as an empty word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}

        def rows() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for texts in _texts(batch):
                distinct, places = _words(texts)
                for word, n in zip(distinct, np.bincount(np.concatenate(places), minlength=len(distinct)).tolist()):
                    counts[word] = counts.get(word, 0) + n
                if len(counts) > HELD:
                    yield rows()
        yield rows()

    return docs.select(F.col("text").cast("binary")).mapInArrow(counted, "word binary, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: bytes) -> int:
    return 1 + zlib.crc32(word[-2:]) % ENDINGS


class Vocabulary:
    """Ids and counts of the most frequent words, and the sizes of the groups that the others form."""

    def __init__(self, counts: DataFrame):
        room = gru.VOCABULARY - ENDINGS - 1
        most = counts.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(CARRIED).collect()
        self.counts = {bytes(row.word): row.n for row in most}
        self.ids = {bytes(row.word): i + ENDINGS + 1 for i, row in enumerate(most[:room])} | {END_WORD: gru.END}
        ends = counts.where(F.length("word") == 0).first()
        self.counts[END_WORD] = ends.n if ends else 0
        total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
        self.tokens, self.words = total.n or 0, total.words
        # of each group, how many tokens and words it has that are without an id of their own
        group = F.crc32(F.substring("word", -2, 2)) % ENDINGS
        self.groups = np.zeros((ENDINGS + 1, 2))
        for row in counts.groupBy(group.alias("g")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
            self.groups[row.g + 1] = row.n, row.words
        for word in self.ids:
            self.groups[_ending(word)] -= self.counts[word], word in self.counts and self.counts[word] > 0

    def encode(self, distinct: list[bytes]) -> np.ndarray:
        return np.array([self.ids[word] if word in self.ids else _ending(word) for word in distinct], np.int32)


def _training(vocabulary: Vocabulary, weights: gru.Weights, rate: float) -> Callable:
    """A task's pass over its texts, from common weights on; gives its weights and how many tokens it saw."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {name: values.copy() for name, values in weights.items()}
        sums, seen = {name: np.full_like(values, 1e-2) for name, values in own.items()}, 0

        def ids() -> Iterator[np.ndarray]:
            nonlocal seen
            for batch in batches:
                for texts in _texts(batch):
                    distinct, places = _words(texts)
                    encoded = vocabulary.encode(distinct)
                    for p in places:
                        seen += len(p)
                        yield encoded[p]

        gru.train(own, sums, ids(), rate)
        if seen:
            yield _trained(own, seen)

    return learn


TRAINED = "weights binary, seen long"


def _trained(weights: gru.Weights, seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(weights)], pa.binary()), pa.array([seen], pa.int64())], ["weights", "seen"])


def _mean(rows: Iterable[tuple[bytes, int]]) -> tuple[gru.Weights | None, int]:
    """The mean of several tasks' weights by the tokens that they saw, one task's at a time; and all their tokens."""
    total, mean = 0, None
    for weights, seen in rows:
        total += seen
        own = pickle.loads(weights)
        mean = own if mean is None else {k: v + (own[k] - v) * np.float32(seen / total) for k, v in mean.items()}
    return mean, total


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mean, seen = _mean((w.as_py(), n.as_py()) for batch in batches for w, n in zip(*batch.columns))
    if mean is not None:
        yield _trained(mean, seen)


def _averaged(trained: DataFrame) -> gru.Weights | None:
    """Average groups of tasks, then groups of groups, until the driver can take the few that are left."""
    level, merged = 0, saved(trained, "trained-0")
    while (n := merged.count()) > MERGED:
        level += 1
        merged = saved(merged.repartition(-(-n // MERGED)).mapInArrow(_merge, TRAINED), f"trained-{level}")
    return _mean((row.weights, row.seen) for row in merged.toLocalIterator())[0]


def learn_model(docs: DataFrame, vocabulary: Vocabulary) -> gru.Weights:
    """Train on all of ``docs(doc_id, text)``; without any, the network keeps its first random weights."""
    run = lambda rows, weights, rate: rows.select(F.col("text").cast("binary")).mapInArrow(_training(vocabulary, weights, rate), TRAINED)
    # the first documents are picked by their ids alone, so that only their own texts are moved
    hashed = F.xxhash64("doc_id")
    last = docs.select(hashed.alias("hash")).orderBy("hash").limit(FIRST_DOCUMENTS).agg(F.max("hash")).first()[0]
    few = docs.where(hashed <= F.lit(last)).limit(FIRST_DOCUMENTS).repartition(1)
    weights = _mean((row.weights, row.seen) for row in run(few, gru.new_weights(), FIRST_RATE).toLocalIterator())[0] or gru.new_weights()
    return _averaged(run(docs, weights, RATE)) or weights


def _scoring(vocabulary: Vocabulary, weights: gru.Weights) -> Callable:
    """Scores texts, but for the counts of words that aren't carried, which are handed on."""
    carried, groups = vocabulary.counts, np.log10(vocabulary.groups.sum(axis=1) + 1)
    every = np.log10(vocabulary.tokens + vocabulary.words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: dict[int, tuple] = {}
        numbers = count()

        def ids() -> Iterator[np.ndarray]:
            """Each text's ids; the rest of its row waits for the network's score."""
            for batch in batches:
                keys = zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist())
                for texts in _texts(batch):
                    distinct, places = _words(texts)
                    encoded = vocabulary.encode(distinct)
                    counts = np.array([carried.get(word, -1) for word in distinct])
                    logs = np.log10(np.maximum(counts, 0) + 1)
                    # a word without an id of its own has its share of its group
                    shares = np.where((encoded > 0) & (encoded <= ENDINGS), logs - groups[np.minimum(encoded, ENDINGS)], 0)
                    for p in places:
                        open_rows[next(numbers)] = (*next(keys), len(p), int((counts[p] > 0).sum()), logs[p].sum() - len(p) * every, shares[p].sum(),
                                                [distinct[i] for i in p[counts[p] < 0]])
                        yield encoded[p]

        scored = gru.log_probabilities(weights, ids())
        while rows := [(*open_rows.pop(number), log / np.log(10)) for number, log in islice(scored, ROWS)]:
            *columns, shares, rare, logs = zip(*rows)
            columns += [[a + b for a, b in zip(shares, logs)], rare]
            kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                             ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    return score


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows of ``docs(doc_id, text)`` that aren't ``held_out``, and score all of them.

    ``score`` is the model's log10 probability of the whole text with its end,
    ``base_score`` that of word counts alone.  A null text counts as empty.
    Rows with a null doc_id are scored, but not learned from.
    """
    learned = docs.where(~held_out).select("doc_id", "text")
    counts = saved(count_words(learned), "word-counts")
    vocabulary = Vocabulary(counts)
    weights = learn_model(learned, vocabulary)
    kind = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<binary>"
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary"))
    scored = saved(rows.mapInArrow(_scoring(vocabulary, weights), kind).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word") \
        .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is as text of this corpus; a seventh of the documents isn't learned from."""
    return score_documents(read_table(spark, folder, "documents"), fold("doc_id", 7) == 2)
