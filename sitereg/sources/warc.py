"""Read gzip WARC archives into one row per record.

Spark has no WARC source, and ``binaryFile`` would hold a whole (still
compressed) archive in one row.  Instead the manifest of archive paths is
spread over tasks and each task streams its files with ``mapInPandas``,
decompressing member by member and framing records by ``Content-Length``,
so memory per task is one record plus one output batch.  A missing or
damaged file yields the records read before the damage and one error row;
the other files are unaffected.

``read_records_at`` reads single records instead, by the places that a crawl
index gives, and touches no other bytes of the archives.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WARC_ROW_TYPE = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("rec_type", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("warc_date", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

#: A record read by its place in an archive: ``offset`` stands for its number.
PLACED_ROW_TYPE = T.StructType([T.StructField("offset", T.LongType()) if f.name == "record_no" else f for f in WARC_ROW_TYPE])

_STANDARD_DATE = re.compile(r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z")

BATCH_BYTES = 32 << 20
#: Compressed bytes of single records that one task fetches.
FETCH_BYTES = 128 << 20


class WarcFormatError(ValueError):
    pass


def _read_line(stream) -> bytes:
    return stream.readline()


def iter_warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record of an uncompressed WARC byte stream."""
    while True:
        line = _read_line(stream)
        while line in (b"\r\n", b"\n"):
            line = _read_line(stream)
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise WarcFormatError(f"expected a WARC version line, got {line[:40]!r}")
        headers: dict[str, str] = {}
        while True:
            line = _read_line(stream)
            if not line:
                raise WarcFormatError("record header cut short")
            if line in (b"\r\n", b"\n"):
                break
            name, _, value = line.decode("utf-8", errors="replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        try:
            length = int(headers["content-length"])
        except (KeyError, ValueError) as exc:
            raise WarcFormatError("record without a valid Content-Length") from exc
        block = stream.read(length)
        if len(block) != length:
            raise WarcFormatError("record block cut short")
        yield headers, block


def _local(path: str) -> str:
    """A local file path for ``file:`` URIs, unchanged otherwise."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _open(path: str):
    """A binary stream for a local path or a file-system URI (hdfs://, s3://, file://)."""
    path = _local(path)
    if "://" in path:
        from pyarrow import fs as pafs

        filesystem, inner = pafs.FileSystem.from_uri(path)
        return filesystem.open_input_stream(inner)
    return open(path, "rb")


def open_unread(path: str):
    """As ``_open``, for reads from any place; nothing is read ahead."""
    path = _local(path)
    if "://" in path:
        from pyarrow import fs as pafs

        filesystem, inner = pafs.FileSystem.from_uri(path)
        return filesystem.open_input_file(inner)
    return open(path, "rb", buffering=0)


def _size(path: str) -> int:
    path = _local(path)
    if "://" in path:
        from pyarrow import fs as pafs

        filesystem, inner = pafs.FileSystem.from_uri(path)
        info = filesystem.get_file_info(inner)
        if info.type == pafs.FileType.NotFound:
            raise FileNotFoundError(path)
        return info.size
    return os.path.getsize(path)


def full_path(root: str, listed: str) -> str:
    if "://" in listed or os.path.isabs(listed):
        return listed
    return f"{root.rstrip('/')}/{listed}"


def _date(text: str | None) -> dt.datetime | None:
    """A record's date in UTC.  Dates as the WARC standard writes them are read directly, for pandas takes a millisecond to guess a format."""
    if text is not None and _STANDARD_DATE.fullmatch(text):
        try:
            return dt.datetime.fromisoformat(text[:-1])
        except ValueError:
            return None
    date = pd.to_datetime(text, utc=True, errors="coerce")
    return None if pd.isna(date) else date.tz_convert(None)


def _row(archive: str, place: int, headers: dict[str, str], block: bytes) -> tuple:
    return (archive, place, headers.get("warc-type"), headers.get("warc-target-uri"), _date(headers.get("warc-date")),
            headers.get("content-type"), block, None)


def _frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows in frames of some ``BATCH_BYTES`` of payload."""
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += len(row[6] or b"") + 1000
        if size >= BATCH_BYTES:
            yield pd.DataFrame(out, columns=columns)
            out, size = [], 0
    if out:
        yield pd.DataFrame(out, columns=columns)


def _rows_of(path: str, archive: str) -> Iterator[tuple]:
    record_no = 0
    try:
        with _open(path) as raw, gzip.GzipFile(fileobj=raw, mode="rb") as stream:
            for headers, block in iter_warc_records(stream):
                yield _row(archive, record_no, headers, block)
                record_no += 1
    except FileNotFoundError:
        yield (archive, None, None, None, None, None, None, "missing")
    except (OSError, EOFError, zlib.error, WarcFormatError) as exc:
        yield (archive, None, None, None, None, None, None, f"damaged: {type(exc).__name__}: {exc}")


def _scan(root: str):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for manifest in batches:
            for listed in manifest["path"]:
                yield from _frames(_rows_of(full_path(root, listed), listed), WARC_ROW_TYPE.names)

    return scan


def _dealt_paths(manifest: DataFrame, partitions: int | None) -> DataFrame:
    """Each distinct path once, dealt evenly over tasks.

    They are dealt in turn: paths are so short that partitions by ``path``
    would be joined into one, whose task would then read all the archives.
    """
    n = partitions or int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path").where(F.col("path").isNotNull()).distinct().repartition(n)


def read_warc(manifest: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Records of every archive listed in ``manifest.path`` (relative to ``root``), each read once.

    The result has the record columns plus ``error``: a row with a non-null
    ``error`` reports a missing or damaged file and carries no record.
    """
    return _dealt_paths(manifest, partitions).mapInPandas(_scan(root), WARC_ROW_TYPE)


def _record_at(stream, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """The record whose gzip member starts at ``offset`` and takes at most ``length`` bytes."""
    stream.seek(offset)
    inflate, parts = zlib.decompressobj(wbits=31), []
    while length > 0 and not inflate.eof:
        data = stream.read(min(length, 1 << 20))
        if not data:
            break
        length -= len(data)
        parts.append(inflate.decompress(data))
    if not inflate.eof:
        raise EOFError("the range ends before a record does")
    for record in iter_warc_records(io.BytesIO(b"".join(parts))):
        return record
    raise WarcFormatError("the range holds no record")


def _rows_at(path: str, archive: str, places: Iterable[tuple[str, int, int]]) -> Iterator[tuple]:
    try:
        stream = open_unread(path)
    except OSError as exc:
        error = "missing" if isinstance(exc, FileNotFoundError) else f"unreadable: {exc}"
        yield from ((archive, offset, None, None, None, None, None, error) for _, offset, _ in places)
        return
    with stream:
        for _, offset, length in places:
            try:
                yield _row(archive, offset, *_record_at(stream, offset, length))
            except (OSError, EOFError, zlib.error, ValueError) as exc:
                yield (archive, offset, None, None, None, None, None, f"damaged: {type(exc).__name__}: {exc}")


def _fetch(root: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = (place for batch in batches for place in batch.itertuples(index=False, name=None))
        yield from _frames((row for archive, those in groupby(places, key=lambda place: place[0])
                            for row in _rows_at(full_path(root, archive), archive, those)), PLACED_ROW_TYPE.names)

    return fetch


def read_records_at(places: DataFrame, root: str) -> DataFrame:
    """The records at ``places`` (archive, offset, length: a gzip member's bytes), each read once.

    Only those bytes are read.  Tasks get neighbouring places, so that each
    opens few files, and a large archive is read by many.  As in
    ``read_warc``, a row with an ``error`` carries no record; it tells which
    place leads to none.  Places with a null are left out.
    """
    spark = places.sparkSession
    distinct = places.dropna(subset=["archive", "offset", "length"]).groupBy("archive", "offset").agg(F.max("length").alias("length"))
    distinct = distinct.checkpoint(eager=True)  # sizes, range bounds and the reads use it
    size = distinct.agg(F.sum(F.least("length", F.lit(FETCH_BYTES)))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // FETCH_BYTES))
    ordered = distinct.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInPandas(_fetch(root), PLACED_ROW_TYPE)


def split_scan(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, errors) of a ``read_warc`` result."""
    records = scanned.where(F.col("error").isNull()).drop("error")
    errors = scanned.where(F.col("error").isNotNull()).select("archive", "error")
    return records, errors


def with_record_ids(records: DataFrame) -> DataFrame:
    """``records`` with a ``record_id`` made of archive and place, so that the site jobs can take them as they are."""
    return records.withColumn("record_id", F.concat_ws("#", "archive", "record_no"))


MANIFEST_STATUS_TYPE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])


def _status(root: str):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for manifest in batches:
            rows = []
            for listed in manifest["path"]:
                full = full_path(root, listed)
                try:
                    size = _size(full)
                    with _open(full) as raw:
                        magic = raw.read(2)
                    rows.append((listed, size, None if magic == b"\x1f\x8b" else "not gzip"))
                except FileNotFoundError:
                    rows.append((listed, None, "missing"))
                except OSError as exc:
                    rows.append((listed, None, f"unreadable: {exc}"))
            yield pd.DataFrame(rows, columns=["path", "n_bytes", "error"])

    return check


def manifest_status(manifest: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Which listed archives can be opened: (path, n_bytes, error), each distinct path once.

    Only sizes and the gzip magic number are read, so a large manifest is
    checked without streaming whole archives.
    """
    return _dealt_paths(manifest, partitions).mapInPandas(_status(root), MANIFEST_STATUS_TYPE)

