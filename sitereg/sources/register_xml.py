"""Read the business register's bulk files: XML files inside zip archives.

Spark's XML source can't look into zip archives.  Here the archives' lists of
files are read first; then each file is parsed as it is unpacked, in a task of
its own, with one record in memory at a time.  A missing or damaged archive or
file gives the records before the damage and one row with an ``error``.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitereg.session import shared_dir
from sitereg.sources.warc import full_path, open_unread

#: The element of one record, and the columns of its child elements.
RECORD = "ABR"
FIELDS = {"ABN": "abn", "Name": "company_name", "Status": "status", "Type": "company_type", "Postcode": "postcode"}
ROWS = 5000
_FAULTS = (OSError, EOFError, zlib.error, zipfile.BadZipFile, ElementTree.ParseError, NotImplementedError, RuntimeError)
_MEMBERS = "archive string, member string, error string"
_COLUMNS = ["archive", "member", "position", *FIELDS.values(), "error"]
_RECORDS = ", ".join(f"{c} {'long' if c == 'position' else 'string'}" for c in _COLUMNS)


def _records(stream) -> Iterator[list[str | None]]:
    """The fields of each record of an XML file; absent and empty elements are null."""
    top = None
    for event, element in ElementTree.iterparse(stream, events=("start", "end")):
        top = element if top is None else top
        if event == "end" and element.tag.rpartition("}")[2] == RECORD:
            texts = {child.tag.rpartition("}")[2]: child.text or None for child in element}
            yield [texts.get(name) for name in FIELDS]
            top.clear()


def read_register_zips(manifest: DataFrame, root: str) -> DataFrame:
    """One row per record of the archives listed in ``manifest.path`` (relative to ``root``), each read once.

    ``archive``, ``member`` (the file in it) and ``position`` (from 0) tell a record's place.
    """
    shared_dir(manifest.sparkSession)

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["path"]:
                try:
                    with open_unread(full_path(root, archive)) as raw, zipfile.ZipFile(raw) as opened:
                        names = [(archive, name, None) for name in dict.fromkeys(opened.namelist()) if name.lower().endswith(".xml")]
                except FileNotFoundError:
                    names = [(archive, None, "missing")]
                except _FAULTS as exc:
                    names = [(archive, None, f"damaged: {exc}")]
                yield pd.DataFrame(names, columns=["archive", "member", "error"])

    def rows(archive: str, member: str | None, error: str | None) -> Iterator[tuple]:
        position = 0
        try:
            if error is None:
                with open_unread(full_path(root, archive)) as raw, zipfile.ZipFile(raw) as opened, opened.open(member) as stream:
                    for position, fields in enumerate(_records(stream)):
                        yield (archive, member, position, *fields, None)
        except _FAULTS as exc:
            error = f"damaged: {exc}"
        if error is not None:
            yield (archive, member, None, *[None] * len(FIELDS), error)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for batch in batches:
            for place in batch.itertuples(index=False, name=None):
                for row in rows(*place):
                    out.append(row)
                    if len(out) == ROWS:
                        yield pd.DataFrame(out, columns=_COLUMNS).astype({"position": "Int64"})
                        out = []
        yield pd.DataFrame(out, columns=_COLUMNS).astype({"position": "Int64"})

    listed = manifest.select("path").where(F.col("path").isNotNull()).distinct().mapInPandas(members, _MEMBERS).checkpoint(eager=True)
    tasks = max(1, min(listed.count(), 100 * manifest.sparkSession.sparkContext.defaultParallelism))
    return listed.repartition(tasks).mapInPandas(parse, _RECORDS)
