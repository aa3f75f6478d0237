"""Tell a text's language by Bloom filters of n-grams, one per language, stored bit-sliced.

Every place of the shared table holds one bit per language, so a few reads and
an AND give all languages that contain an n-gram.  A language's filter holds the
n-grams that make up at least ``SHARE`` of its training text, which bounds its
size whatever the corpus.  Per language, the hits over a whole text are counted
and corrected for the filter's false positives; the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.llm.common import fold, per_text
from sitereg.sources.tables import read_table

GRAM = 4
#: An n-gram belongs to a language from this share of its text on, so a language has 20,000 n-grams at most.
SHARE = 5e-5
HASHES = 3
TABLE_BITS = 18
#: Bytes of text looked at in one step; longer texts take several.
PIECE = 1 << 20
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
_SEEDS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


class LanguageFilters(NamedTuple):
    """``table`` has a bit per language at each place; ``wrong`` is each filter's false positive rate."""

    languages: list[str]
    table: np.ndarray
    wrong: np.ndarray


def grams(text: bytes) -> Iterator[np.ndarray]:
    """The text's n-grams of bytes, A-Z in lower case and a space on either side, as 32-bit numbers."""
    padded = b" " + text + b"  "
    for i in range(0, len(padded) - GRAM + 1, PIECE):
        data = _LOWER[np.frombuffer(padded[i:i + PIECE + GRAM - 1], np.uint8)].astype(np.uint32)
        n = len(data) - GRAM + 1
        yield data[:n] << np.uint32(24) | data[1:n + 1] << np.uint32(16) | data[2:n + 2] << np.uint32(8) | data[3:n + 3]


def _places(found: np.ndarray) -> list[np.ndarray]:
    return [(found ^ found >> np.uint32(15)) * seed >> np.uint32(32 - TABLE_BITS) for seed in _SEEDS]


def learn_languages(docs: DataFrame) -> LanguageFilters:
    """Build the filters from all of ``docs(text, lang)``; rows without a text or a language teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts per task and language, handed on whenever they have grown large."""
        counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, (keys, n) in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys, pa.int64()), pa.array(n)],
                                                 ["lang", "gram", "n"])
            counts.clear()

        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, several in texts.items():
                for found in grams(b"  ".join(several)):
                    keys, n = np.unique(found, return_counts=True)
                    if lang in counts:
                        keys, place = np.unique(np.concatenate((counts[lang][0], keys)), return_inverse=True)
                        n = np.bincount(place, np.concatenate((counts[lang][1], n))).astype(np.int64)
                    counts[lang] = keys, n
            if sum(len(keys) for keys, _ in counts.values()) > 2_000_000:
                yield from rows()
        yield from rows()

    taught = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(F.col("text").cast("binary"), "lang")
    counted = taught.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = counted.persist()
    try:
        totals = {row.lang: row.n for row in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        least = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, SHARE * n)])[F.col("lang")] if totals else F.lit(0.0)
        common = counted.where(F.col("n") >= least).select("lang", "gram").toPandas()
    finally:
        counted.unpersist()
    languages = sorted(totals)
    table = np.zeros((1 << TABLE_BITS, -(-len(languages) // 64)), np.uint64)
    for i, lang in enumerate(languages):
        for places in _places(common.gram[common.lang == lang].to_numpy().astype(np.uint32)):
            table[places, i // 64] |= np.uint64(1) << np.uint64(i % 64)
    held = np.array([(table[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, table, held ** HASHES)


def language_shares(text: bytes, filters: LanguageFilters) -> np.ndarray:
    """Per language, the share of the text's n-grams that it contains, corrected for false positives."""
    hits, n = np.zeros(len(filters.languages)), 0
    for found in grams(text):
        first, *others = _places(found)
        masks = filters.table[first]
        for places in others:
            masks = masks & filters.table[places]
        hits += [np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(hits))]
        n += len(found)
    return np.clip((hits / n - filters.wrong) / (1 - filters.wrong), 0, 1)


def predict_language(text: str | Column, filters: LanguageFilters) -> Column:
    """``struct(lang, score)`` of each whole text; the score is the share of its n-grams that the language contains.

    A null text, one without any letter, and every text when nothing was
    learned, is ``und`` with score 0.  Of equal languages the first by name is taken.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def predict(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            if text is None or not filters.languages or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                rows.append({"lang": UNKNOWN, "score": 0.0})
                continue
            shares = language_shares(text, filters)
            best = int(np.argmax(shares))
            rows.append({"lang": filters.languages[best], "score": float(shares[best])})
        return pa.array(rows, kind)

    return per_text(predict, "struct<lang: string, score: double>", text)


def learned_from(docs: DataFrame) -> LanguageFilters:
    """Filters learned from three of four folds of ``docs(doc_id, text, lang)``; the fourth stays for measuring."""
    return learn_languages(docs.where(fold("doc_id", 4) != 2))


def in_known_language(docs: DataFrame, filters: LanguageFilters, least: float = 0.1) -> DataFrame:
    """``docs`` without texts that have no letters, or of whose n-grams no language knows a share of ``least``."""
    rows = docs.select(F.struct("*").alias("_row"), predict_language("text", filters).alias("_found"))
    return rows.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= least)).select("_row.*")


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                       predict_language("text", learned_from(docs)).alias("_p")) \
        .select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), "_p.score")
