"""From raw documents to token ids of clean, distinct training texts.

Each stage takes the documents that the one before it kept.  All but the last
return the columns that they were given.  The folder also holds the tables
``labels`` (doc_id, quality) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitereg.llm import contamination, languages, near_copies, pieces, quality
from sitereg.llm.common import saved
from sitereg.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language of the corpus; texts without letters, or that no language explains, go."""
    return languages.in_known_language(docs, languages.learned_from(docs))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.of_good_quality(docs, quality.learned_from(docs, read_table(spark, folder, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark passages to a twentieth or more."""
    return contamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's piece ids, and the text that they stand for."""
    return pieces.with_pieces(docs, pieces.default_model())


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_copies", distinct_texts),
    ("benchmarks", free_of_benchmarks),
    ("pieces", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stage's result written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
