"""Helpers shared by the text operators: whole-text UDFs, learning folds and saved intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.session import run_dir


def per_text(function: Callable[[pa.Array], pa.Array], returns, text: str | Column) -> Column:
    """Apply ``function`` to Arrow batches of whole texts, given as UTF-8 bytes.

    The expression is marked nondeterministic so that Spark evaluates it once
    per row even when a filter and a projection both use its result.
    """

    def batch(texts: pa.Array) -> pa.Array:
        return function(texts)

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(batch, returns).asNondeterministic()(column.cast("binary"))


def fold(key: str | Column, folds: int) -> Column:
    """Stable fold of a row: crc32 of the key's text modulo ``folds``; null for a null key."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string")) % folds


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation, and several
    readers of the result share one computation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that this run wrote itself, once later ones replace it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def slabs(texts: pa.Array, most: int = 8 << 20) -> Iterator[list[str]]:
    """Whole texts as strings (null: empty), in lists of about ``most`` bytes; a longer text is alone."""
    held, size = [], 0
    for text in texts:
        value = text.as_py() or b""
        if held and size + len(value) > most:
            yield held
            held, size = [], 0
        held.append(value.decode("utf-8", "replace"))
        size += len(value)
    if held:
        yield held


def distinct_words(texts: list[str] | list[bytes]) -> tuple[list, np.ndarray, np.ndarray]:
    """Split texts at each space: the distinct words, each word's place among them, and where each text's words begin."""
    split = pc.split_pattern(pa.array(texts, pa.large_binary() if isinstance(texts[0], bytes) else pa.large_string()), " ")
    coded = split.flatten().dictionary_encode()
    # by way of numpy, which makes the objects several times faster than to_pylist
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), split.offsets.to_numpy()


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``flat`` one after another, and where each begins in the result (with the end)."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return flat[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends
