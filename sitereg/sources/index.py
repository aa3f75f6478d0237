"""The crawl index: JSON text lines, one per capture.

``parse_index`` types every line that is a JSON object and sets the other
lines aside as a quarantine; ``lookup_archives`` and ``first_captures`` are the
two questions the pipeline asks of the index before it reads archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitereg.functions.columns import host_has_suffix, url_host

_FIELDS = ("urlkey", "timestamp", "url", "mime", "status", "digest", "length", "offset", "filename")
_CORRUPT = "_corrupt_line"
INDEX_JSON_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in _FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)

def _digits_as(c: str, dtype: str):
    return F.when(F.col(c).rlike(r"^[0-9]+$"), F.col(c).try_cast(dtype))


def parse_index(index_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split index lines into typed captures and quarantined lines.

    Returns ``(captures, quarantine)``.  A line whose text is not a JSON
    object (cut-short text, arrays, scalars) lands in the quarantine with its
    ``line_id``, ``crawl`` and text; captures plus quarantine equal the input.
    """
    parsed = index_lines.select(
        "line_id", "crawl", "line",
        F.from_json("line", INDEX_JSON_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT,
                                                 "mode": "PERMISSIVE"}).alias("j"),
    )
    is_object = F.col(f"j.{_CORRUPT}").isNull() & F.col("j").isNotNull()
    captures = parsed.where(is_object).select(
        "line_id", "crawl",
        F.col("j.url").alias("url"),
        # the index writes UTC; the zone is stated so the session's zone cannot shift it
        F.when(F.col("j.timestamp").rlike(r"^[0-9]{14}$"),
               F.try_to_timestamp(F.concat(F.col("j.timestamp"), F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")))
        .alias("captured_at"),
        _digits_as("j.status", "int").alias("status"),
        F.col("j.mime").alias("mime"),
        F.col("j.digest").alias("digest"),
        _digits_as("j.length", "bigint").alias("length"),
        _digits_as("j.offset", "bigint").alias("offset"),
        F.col("j.filename").alias("filename"),
    )
    quarantine = parsed.where(~is_object).select("line_id", "crawl", F.col("line").alias("text"))
    return captures, quarantine


def matching_captures(captures: DataFrame, crawl: str | None, domain: str = "*.com.au") -> DataFrame:
    """Captures of one crawl (all crawls when None) whose URL host matches a domain wildcard.

    ``*.com.au`` matches the host ``com.au`` and any host ending in ``.com.au``;
    a domain without a wildcard must equal the host.
    """
    host = url_host("url")
    if domain.startswith("*."):
        cond = host_has_suffix(host, domain[1:])
    else:
        cond = host == F.lit(domain.lower())
    if crawl is not None:
        cond = (F.col("crawl") == F.lit(crawl)) & cond
    return captures.where(cond)


def lookup_archives(captures: DataFrame, crawl: str, domain: str, base_url: str) -> DataFrame:
    """One row per archive holding matching captures, with its download URL and file name."""
    return (matching_captures(captures, crawl, domain)
            .where(F.col("filename").isNotNull())
            .groupBy("filename")
            .agg(F.count(F.lit(1)).alias("n_captures"))
            .select("filename",
                    F.concat(F.lit(base_url), F.col("filename")).alias("archive_url"),
                    F.substring_index("filename", "/", -1).alias("basename"),
                    "n_captures"))


def first_captures(captures: DataFrame, crawl: str, domain: str, n: int) -> DataFrame:
    """The first ``n`` matching captures by url, filename, line_id (nulls last).

    A top-n is the feature here: it is the capped index query issued before
    downloading.  Spark plans it as a per-partition top-n and a final merge.
    """
    ordered = matching_captures(captures, crawl, domain).orderBy(
        F.col("url").asc_nulls_last(), F.col("filename").asc_nulls_last(), F.col("line_id").asc_nulls_last())
    return ordered.limit(n).select("line_id", "url", "filename", "captured_at")


def indexed_archives(captures: DataFrame, suffix: str = ".com.au") -> DataFrame:
    """Distinct archives named by any capture whose URL host (any case) ends with ``suffix``."""
    return (captures.where(F.coalesce(url_host("url").endswith(F.lit(suffix.lower())), F.lit(False)))
            .where(F.col("filename").isNotNull())
            .select(F.col("filename").alias("archive")).distinct())
