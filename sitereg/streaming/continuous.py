"""The site-to-company mapping, kept current while archive records and register rows stream in.

Each micro-batch adds what may still count: the first capture of each URL that
it holds, and one row per ABN and extract.  Which of them do count is decided
by key over all batches: a capture gives way to an earlier one whenever that
arrives, and all companies give way once a newer extract does.  The mapping made
from the survivors therefore withdraws links that newer data refutes.  As the
decisions are minima and maxima, neither order, batch sizes nor repeated
batches change the result.

The rows lie in lasting tables (``sinks/lasting.py``), so a batch counts whole
or not at all.  After ``COMPACTED`` batches the survivors replace all rows, which
keeps the tables near the size of the current state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.operators.dedup import first_per_key
from sitereg.plans.mapping import name_pairs
from sitereg.plans.registry import fill_defaults, reduce_extract
from sitereg.plans.sites import SITE_COLUMNS, extract_websites, reject_reason
from sitereg.session import run_dir
from sitereg.sinks.lasting import LastingTables
from sitereg.sources.tables import read_table
from sitereg.streaming.incremental import stream_table

#: A table is reduced to the rows that count when it has so many parts.
COMPACTED = 16
DATABASE = "continuous_sites"


def first_captures(sites: DataFrame) -> DataFrame:
    """Each URL's first row by archive, then record_no."""
    return first_per_key(sites, ["url"], ["archive", "record_no"])


def current_companies(rows: DataFrame) -> DataFrame:
    """One row per ABN of the newest extract among ``rows``, with the register's defaults."""
    newest = rows.agg(F.max("source_file").alias("newest"))  # one row
    return fill_defaults(reduce_extract(rows.join(F.broadcast(newest), F.col("source_file") == F.col("newest")).drop("newest")))


def _valid_sites(index_lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def of_batch(records: DataFrame) -> DataFrame:
        sites = extract_websites(records, index_lines)
        return first_captures(sites.where(reject_reason(sites).isNull()).select(*SITE_COLUMNS))
    return of_batch


def _newest_rows(rows: DataFrame) -> DataFrame:
    """What can still count of register rows: one per ABN of the newest extract among them."""
    kept = current_companies(rows).select("src_row", "source_file")
    return rows.join(kept, ["src_row", "source_file"], "left_semi").select("abn", "src_row", "source_file", "company_name", "status", "company_type")


def _drain(tables: LastingTables, name: str, stream: DataFrame, of_batch: Callable[[DataFrame], DataFrame],
           reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Add each micro-batch's rows to the table, and reduce the table now and then."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run = tables.begin(f"{name}-{batch_id}")
        rows = run.append(name, of_batch(batch))
        if len(run.tables[name]) >= COMPACTED:
            run.replace(name, reduce(rows))
        run.finish()

    stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{tables.folder}/checkpoints/{name}") \
        .trigger(availableNow=True).start().awaitTermination()


def continuous_mapping(spark: SparkSession, records_path: str, extract_path: str, index_lines: DataFrame, state_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all that arrived since the last call, store the mapping under its name and return it.

    ``(url, abn, confidence_score)``: each site with every company that bears its
    title's name in the newest extract, or with null if none does.
    """
    tables = LastingTables(spark, state_dir, DATABASE)
    _drain(tables, "captures", stream_table(spark, records_path, max_files_per_trigger), _valid_sites(index_lines), first_captures)
    _drain(tables, "register_rows", stream_table(spark, extract_path, max_files_per_trigger), _newest_rows, _newest_rows)
    run = tables.begin("mapping")
    mapping = name_pairs(first_captures(run.read("captures")), current_companies(run.read("register_rows")), site_key="url")
    run.replace("site_mapping", mapping)
    run.finish()
    return tables.read("site_mapping")


def continuous_mapping_job(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Sites and companies linked by name from two streams.  Give the ``state_dir`` of an earlier call to go on from it."""
    path = lambda name: f"{base.rstrip('/')}/{name}.parquet"
    return continuous_mapping(spark, path("warc_records"), path("registry_extract"), read_table(spark, base, "index_lines"),
                              state_dir or run_dir(spark, "continuous-mapping"))
