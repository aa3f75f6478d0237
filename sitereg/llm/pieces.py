"""SentencePiece BPE encoding and decoding with a merge-type prefix table.

Under BPE the encoding of every prefix of a text ends in exactly one token.
The encoder stores that token for each prefix of a segment: an Aho-Corasick
automaton lists the pieces that end at a position, and a piece is the prefix's
last token exactly when it can follow the last token of the prefix before it,
that is, when merging the two pieces' joined text gives these two pieces
again.  The ids are then read backwards from the end.  This takes time linear
in the text, also for very long runs without spaces.

Pieces hold the space mark only as a leading run, so a text falls apart into
segments (a run of spaces and what follows) that encode independently.  Each
distinct word of a batch is encoded once, and remembered for the next ones.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.llm.common import distinct_words, gather, per_text, slabs
from sitereg.sources.tables import read_table

SPACE = "▁"
#: Pairs of pieces whose test a worker remembers, and ids of words; when full, the memory starts anew.
REMEMBERED, REMEMBERED_IDS = 250_000, 1_000_000


class PieceTable:
    """The plain data of a BPE model with byte fallback, small enough to travel with a task."""

    def __init__(self, model_file: str):
        self.name = model_file
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.end_id = model.eos_id()
        self.size = len(ids)
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.scores = {model.id_to_piece(i): (model.get_score(i), i) for i in ids
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if len(self.byte_ids) != 256:
            raise ValueError("the model needs byte fallback")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("the model has pieces that span words")

    def __eq__(self, other: object) -> bool:
        return isinstance(other, PieceTable) and (self.name, self.scores) == (other.name, other.scores)

    def __hash__(self) -> int:
        return hash((self.name, self.size))


class PieceEncoder:
    """Encodes texts to piece ids, and ids back to text."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.pieces = {i: piece for piece, (_, i) in table.scores.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, (_, i) in table.scores.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # "\n" is in no piece of most models; cutting there makes segments repeat more often
        cut = "" if any("\n" in piece for piece in table.scores) else "\n"
        self.segments = re.compile(f"{SPACE}+[^{SPACE}{cut}]*|[^{SPACE}{cut}]+|{cut or '(?!)'}").findall
        self.follows: dict[int, bool] = {}
        self.firsts: dict[int, list[tuple[str, float]] | None] = {}
        self.lasts: dict[int, list[tuple[str, float]] | None] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.remembered = 0
        letters = {i: piece.replace(SPACE, " ").encode() for i, piece in self.pieces.items()}
        letters |= {i: bytes([value]) for value, i in table.byte_ids.items()}
        every = [letters.get(i, b"") for i in range(table.size)]
        self.letters = np.frombuffer(b"".join(every), np.uint8)
        self.letters_size = np.fromiter(map(len, every), np.int64, table.size)
        self.letters_at = np.cumsum(self.letters_size) - self.letters_size
        self.spaced = np.array([i in self.pieces and self.pieces[i].startswith(SPACE) for i in range(table.size)])

    def edge(self, piece: int, side: int) -> list[tuple[str, float]] | None:
        """How a piece's first (side 0) or last (side -1) part grows while its characters are merged.

        Each entry is a part and the score at which it is merged into the next;
        scores only fall, as a merge waits for those that it builds on.  None
        for a piece that merging its characters doesn't give.
        """
        text, scores = self.pieces[piece], self.table.scores
        parts, grown, low = list(text), [], float("inf")
        while len(parts) > 1:
            best = max(((scores[a + b][0], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores),
                       default=None)
            if best is None:
                return None
            low, at, outer = min(low, best[0]), -best[1], parts[side]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if parts[side] != outer:
                grown.append((outer, low))
        return [*grown, (text, float("-inf"))]

    def can_follow(self, before: int, after: int) -> bool:
        """Whether pieces ``before`` (-1: none, or an unknown character) and ``after`` both stay whole side by side.

        They do unless, at some time while both grow, their touching parts
        form a piece that is merged before either part is.  Of equal scores
        the leftmost is merged first.
        """
        firsts, lasts = self.firsts, self.lasts
        if after not in firsts:
            firsts[after] = self.edge(after, 0)
        right = firsts[after]
        if before < 0 or right is None:
            return right is not None
        if before not in lasts:
            lasts[before] = self.edge(before, -1)
        left, scores, i, j = lasts[before], self.table.scores, 0, 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            joint = scores.get(a + b)
            if joint and joint[0] > a_until and joint[0] >= b_until:
                return False
            if a_until == b_until == float("-inf"):
                return True
            if a_until >= b_until:
                i += 1
            else:
                j += 1

    def encode_segment(self, segment: str) -> tuple[int, ...]:
        # for each prefix length: its last token, or -1 for a character outside the vocabulary, and that token's length
        last, length = [-1] * (len(segment) + 1), [1] * (len(segment) + 1)
        follows, found = self.follows, 0
        for end, (piece, size) in self.automaton.iter(segment):
            if end < found:  # this prefix has its token, and there is only one
                continue
            before = last[end + 1 - size]
            pair = (before << 32) + piece
            valid = follows.get(pair)
            if valid is None:
                if len(follows) > REMEMBERED:
                    follows.clear()
                valid = follows[pair] = self.can_follow(before, piece)
            if valid:
                found = end + 1
                last[found], length[found] = piece, size
        ids, at = [], len(segment)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
            else:
                ids.extend(self.table.byte_ids[b] for b in reversed(segment[at - 1].encode()))
            at -= length[at]
        return tuple(reversed(ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts, each with its end id, one after another, and where each text's ids begin (with the end)."""
        end = np.array([self.table.end_id], np.int32)
        distinct, codes, bounds = distinct_words(texts)
        known = self.known
        new = {word: self.encode_segment(SPACE + word) for word in distinct if word not in known}
        known.update(new)
        found = [known[word] for word in distinct]
        self.remembered += sum(map(len, new.values()))
        if self.remembered > REMEMBERED_IDS:
            known.clear()
            self.remembered = 0
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat, ends = gather(np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), (np.cumsum(sizes) - sizes)[codes], sizes[codes])
        # spaces beside other spaces are encoded together with them
        runs = np.add.reduceat(np.array([not word or word[-1] == SPACE for word in distinct])[codes], bounds[:-1]) > 0
        parts = []
        for text, a, b, several in zip(texts, ends[bounds], ends[bounds[1:]], runs):
            if several:
                segments = self.segments((SPACE + text).replace(" ", SPACE)) if text else []
                parts.append(np.array([i for s in segments for i in self.encode_segment(s)], np.int32))
            else:
                parts.append(flat[a:b])
            parts.append(end)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return np.concatenate(parts), np.concatenate(([0], np.cumsum(sizes)[1::2]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: control ids are silent, and the space added before the first word is removed."""
        text = gather(self.letters, self.letters_at[ids], self.letters_size[ids])[0].tobytes().decode("utf-8", "replace")
        shown = ids[self.letters_size[ids] > 0]
        return text[1:] if len(shown) and self.spaced[shown[0]] else text


@lru_cache(maxsize=2)
def _encoder(table: PieceTable) -> PieceEncoder:
    """The worker's encoder, kept while its tables are in use."""
    return PieceEncoder(table)


def encode_texts(text: str | Column, model_file: str) -> Column:
    """``array<int>``: the piece ids of each text, with an end id.

    A null or empty text gives the end id alone.  The model file is read where
    the query is planned and travels with the tasks.
    """
    table = PieceTable(model_file)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(table)
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32()))] + [
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)) for ids, bounds in map(encoder.encode, slabs(texts))])

    return per_text(encode, "array<int>", text)


def decode_ids(ids: str | Column, model_file: str) -> Column:
    """The text of each id list; null for a null list."""
    table = PieceTable(model_file)

    def decode(lists: pa.Array) -> pa.Array:
        encoder = _encoder(table)
        return pa.array([encoder.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.string())

    decode.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "string").asNondeterministic()(F.col(ids) if isinstance(ids, str) else ids)


def round_trip(text: str | Column, model_file: str) -> Column:
    """``struct(ids, decoded)``: as ``encode_texts`` and ``decode_ids``, in one pass through one Python worker."""
    table = PieceTable(model_file)

    def both(texts: pa.Array) -> pa.Array:
        encoder, lists, decoded = _encoder(table), [pa.array([], pa.list_(pa.int32()))], []
        for ids, bounds in map(encoder.encode, slabs(texts)):
            lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)))
            decoded += [encoder.decode(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
        return pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return per_text(both, "struct<ids: array<int>, decoded: string>", text)


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs(doc_id, text)`` as (doc_id, ids, decoded), one row per row of ``docs``."""
    return docs.select("doc_id", round_trip("text", model_file).alias("_r")).select("doc_id", "_r.ids", "_r.decoded")


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: the number of ids, and SHA-256 digests of the ids and of the decoded text."""
    return with_pieces(docs, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests_job(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encode every document with the 32k piece vocabulary, decode it again, and give both digests."""
    return piece_digests(read_table(spark, folder, "documents"), model_file or default_model())
