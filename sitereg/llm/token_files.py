"""Tokenise documents and keep their ids as entropy-coded binary blocks.

The format is a Parquet dataset of two folders, so any store that Spark
writes to can hold it and a task that is run again replaces its own output:

``blocks``
    one row per block of whole documents: ``shard`` and ``block`` (their order
    is the order of the ids), ``shard_offset`` (ids of the shard before the
    block), ``doc_ids``, ``lengths``, and the block's rANS ``words``, with
    ``states`` and ``offsets`` of its checkpoints, and a ``checksum`` (CRC-32 of
    the ids as little-endian 32-bit numbers).  A block, or the part between two
    checkpoints, decodes on its own.
``shares``
    the shared table of token frequencies that all blocks are coded with.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from sitereg.llm.ans import Coder, frequency_table
from sitereg.llm.common import distinct_words, gather, per_text, saved, slabs
from sitereg.session import run_dir
from sitereg.sources.tables import read_table

#: Ids in a block, about; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 19
#: Bytes of words and ids that a worker remembers from one batch to the next; beyond these, the memory starts anew.
REMEMBERED = 64 << 20
BLOCKS = ("shard int, block long, shard_offset long, doc_ids array<long>, lengths array<long>, words binary, "
          "states binary, offsets array<long>, checksum long")

class TextEncoder:
    """A byte-level tokenizers model that encodes each distinct word once, and remembers it for the next batches.

    Such a vocabulary splits a text at every space that has no white space on
    either side, so the words between these spaces encode independently.
    Texts with other spaces, or with a token that was added to the vocabulary
    and may hold any characters, are encoded as they are.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        pieces = self.tokenizer.get_vocab(with_added_tokens=True)
        self.after_space = np.zeros(max(pieces.values()) + 1, bool)
        self.after_space[[i for piece, i in pieces.items() if piece.startswith("\u0120")]] = True  # stands for a space
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.sizes = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that follow a space, one after another, and how many each has.

        They are encoded as one text, in which every word starts with the one
        id that holds its space.
        """
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i in range(0, len(words), 20_000):
            (found,) = self.whole([" " + " ".join(words[i:i + 20_000])])
            ids.append(np.array(found, np.uint32))
            sizes.append(np.diff(np.flatnonzero(self.after_space[ids[-1]]), append=len(found)))
        return np.concatenate(ids), np.concatenate(sizes)

    def recall(self, words: list[str]) -> np.ndarray:
        """The places of distinct words among the known ones; those that are new are encoded and added."""
        if self.known.nbytes + self.ids.nbytes > REMEMBERED:
            self.forget()
        asked = pa.array(words, pa.large_string())
        places = pc.index_in(asked, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        new = places < 0
        places[new] = len(self.known) + np.arange(new.sum())
        added = asked.filter(pa.array(new))
        ids, sizes = self.words(added.to_pylist())
        self.known = pa.concat_arrays([self.known, added])
        self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
        return places

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """The ids of each text, with ``end_id`` after it."""
        distinct, codes, bounds = distinct_words(["" if any(token in text for token in self.added) else text for text in texts])
        odd = np.array([not w or w[0].isspace() or w[-1].isspace() for w in distinct], bool)
        places = self.recall([w for w, skip in zip(distinct, odd) if not skip])
        starts, sizes = np.zeros((2, len(distinct)), np.int64)
        starts[~odd], sizes[~odd] = (np.cumsum(self.sizes) - self.sizes)[places], self.sizes[places]
        starts, sizes = starts[codes], sizes[codes]
        sizes[bounds[:-1]] = 0  # the first word follows no space
        flat, ends = gather(self.ids, starts, sizes)
        ends = ends[bounds]
        plain = np.add.reduceat(odd[codes], bounds[:-1]) == 0
        end = np.array([end_id], np.uint32)
        firsts = self.whole([distinct[codes[b]] if p else t for t, b, p in zip(texts, bounds, plain)])
        return [np.concatenate((np.array(first, np.uint32), flat[a:b] if p else flat[:0], end))
                for first, a, b, p in zip(firsts, ends, ends[1:], plain)]


def encode_texts(text: str | Column, tokenizer_file: str, end_id: int, kind: str = "<u4") -> Column:
    """``binary``: each text's ids and ``end_id`` as numbers of numpy type ``kind``; null counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        encoder = _encoder(definition)
        return pa.array([ids.astype(kind).tobytes() for slab in slabs(texts) for ids in encoder.encode(slab, end_id)],
                        pa.binary())

    return per_text(encode, "binary", text)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def count_tokens(tokens: DataFrame, vocabulary: int, kind: str = "<u4") -> np.ndarray:
    """How often each id occurs in all of ``tokens(ids)``; tasks count first, so a row per id and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(vocabulary, np.int64)
    for row in rows:  # a row per id of the vocabulary at most
        counts[row.id] = row.n
    return counts


def _blocks(shares: np.ndarray, kind: str):
    """Codes a shard's documents, in their order, into blocks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard = Coder(shares), TaskContext.get().partitionId()
        doc_ids, parts, size, block, offset = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            words, states, offsets = coder.encode(ids)
            values = [shard, block, offset, doc_ids, [len(p) for p in parts], words.astype("<u4").tobytes(),
                      states.astype("<u8").tobytes(), offsets.tolist(), zlib.crc32(ids.astype("<u4"))]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(),
                     pa.binary(), pa.list_(pa.int64()), pa.int64()]
            names = [field.split()[0] for field in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids.as_buffer(), kind))
                size += len(parts[-1])
                if size >= BLOCK_TOKENS:
                    yield row()
                    doc_ids, parts, size, block, offset = [], [], 0, block + 1, offset + size
        if parts:
            yield row()

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of ``docs(doc_id, text)`` under ``path``, in ascending doc_id order (null first).

    Every row is written: repeated doc_ids stay separate documents next to
    each other, and a null or empty text is the end id alone.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = max(Tokenizer.from_str(file.read()).get_vocab_size(with_added_tokens=True), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    tokens = saved(docs.select("doc_id", encode_texts("text", tokenizer_file, end_id, kind).alias("ids")), "token-ids")
    shares = frequency_table(count_tokens(tokens, vocabulary, kind))
    spark.createDataFrame([(shares.astype("<u4").tobytes(),)], "shares binary").write.parquet(f"{path}/shares")
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(_blocks(shares, kind), BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` per document: its ids as little-endian 32-bit numbers, and how many ids precede it."""
    shares = np.frombuffer(spark.read.parquet(f"{path}/shares").first().shares, "<u4")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shares)
        for batch in batches:
            for row in range(batch.num_rows):
                (block,) = batch.slice(row, 1).to_pylist()
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = coder.decode(np.frombuffer(block["words"], "<u4"),
                                   np.frombuffer(block["states"], "<u8").reshape(len(block["offsets"]), -1),
                                   np.array(block["offsets"]), int(ends[-1])).astype("<u4")
                if zlib.crc32(ids) != block["checksum"]:
                    raise ValueError(f"shard {block['shard']}, block {block['block']}: the checksum doesn't match")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["shard"]] * len(lengths), pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                     pa.array(block["shard_offset"] + ends - lengths),
                     pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())],
                    ["shard", "doc_id", "start", "ids"])

    # a row per shard, so at most as many as the writing job had tasks
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    docs = blocks.mapInArrow(decode, "shard int, doc_id long, start long, ids binary")
    return docs.join(F.broadcast(starts), "shard").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "ids")


def token_file_digests(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the token files, read them back, and give each document's place, length and CRC-32 of its ids."""
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_file_digests_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                           end_id: int = 2) -> DataFrame:
    """Turn every document into token files under the shared folder, and describe them as read back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_file_digests(read_table(spark, folder, "documents"), run_dir(spark, "token-files"), tokenizer_file, end_id)
