"""Tables that last from run to run and change together.

A run writes its rows into new folders, and when all of them are complete it
adds one record that names the folders of every table.  Readers go by the
newest record.  So a run that stops anywhere has changed nothing, whoever reads
meanwhile sees tables that belong together, and the run can simply be started
again.  Starting the latest finished run again replaces what it did: it begins
with the tables that it found the first time.

Older versions stay readable by their record.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "number long, base long, run string, finished_at timestamp, tables map<string, array<string>>"


@dataclass(frozen=True)
class Version:
    """What a finished run left: the folders of each table.  ``base`` is the number of the version it started from."""

    number: int
    base: int
    run: str
    tables: dict[str, list[str]]


class LastingTables:
    """The tables of one folder, and their names in a ``database`` of the catalog, if one is given."""

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark, self.folder, self.database = spark, folder.rstrip("/"), database

    def versions(self) -> list[Version]:
        """All finished runs, oldest first; their records are one small row per run."""
        try:
            rows = self.spark.read.schema(RECORDS).parquet(f"{self.folder}/runs").orderBy("number").collect()
        except Exception as exc:  # an absent folder means that no run has finished yet
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise
        return [Version(r.number, r.base, r.run, r.tables) for r in rows]

    def latest(self, run: str | None = None) -> Version | None:
        """The newest version, or the newest that the named run left."""
        return next((v for v in reversed(self.versions()) if run in (None, v.run)), None)

    def path(self, name: str, parts: list[str]) -> str:
        return f"{self.folder}/{name}/{{{','.join(parts)}}}"

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """A table as the newest or the given version has it."""
        version = version or self.latest()
        if version is None or name not in version.tables:
            raise LookupError(f"no finished run has written {name!r} to {self.folder}")
        return self.spark.read.parquet(self.path(name, version.tables[name]))

    def begin(self, run: str) -> Run:
        """A new run, which starts from the newest version; the latest run, repeated, from the version before it."""
        found = self.versions()
        base = found[-1] if found else None
        if base is not None and base.run == run:
            base = next((v for v in found if v.number == base.base), None)
        return Run(self, run, (found[-1].number if found else 0) + 1, base)

    def publish(self) -> None:
        """Let the catalog's names stand for the newest version; repeat it after a run that stopped just before."""
        version = self.latest()
        if self.database is None or version is None:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for name, parts in version.tables.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS SELECT * FROM parquet.`{self.path(name, parts)}`")


@dataclass
class Run:
    """Writes new versions of tables, which count from ``finish`` on."""

    store: LastingTables
    run: str
    number: int
    base: Version | None
    tables: dict[str, list[str]] = field(init=False)

    def __post_init__(self) -> None:
        self.tables = dict(self.base.tables) if self.base else {}

    def read(self, name: str) -> DataFrame | None:
        """A table with what this run has written so far; None if there isn't one yet."""
        parts = self.tables.get(name)
        return self.store.spark.read.parquet(self.store.path(name, parts)) if parts else None

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the table anew."""
        part = f"{self.number:06d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.store.folder}/{name}/{part}")
        self.tables[name] = [part]
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to the table; those it has stay where they are."""
        before = self.tables.get(name, [])
        self.replace(name, rows)
        self.tables[name] = before + self.tables[name]
        return self.read(name)

    def finish(self) -> None:
        """Make all that was written count at once, by one record in one file, then switch the catalog's names."""
        record = self.store.spark.createDataFrame(
            [(self.number, self.base.number if self.base else 0, self.run, self.tables)],
            "number long, base long, run string, tables map<string, array<string>>")
        record.select("number", "base", "run", F.current_timestamp().alias("finished_at"), "tables") \
            .coalesce(1).write.mode("append").parquet(f"{self.store.folder}/runs")
        self.store.publish()
