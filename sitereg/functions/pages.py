"""Arrow-batched UDFs that decode response records and read their HTML.

Each UDF sees a whole Arrow batch of payloads and returns a struct column, so
every page is decoded and parsed once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitereg.functions import html as _html
from sitereg.functions import http as _http

HTTP_PARTS_TYPE = T.StructType([
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("declared_charset", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])
_HTTP_PARTS_ARROW = pa.struct([("http_status", pa.int32()), ("content_type", pa.string()), ("declared_charset", pa.string()),
                               ("body", pa.binary()), ("error", pa.string())])

PAGE_FIELDS_TYPE = T.StructType([
    T.StructField("http_status", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("title_error", T.StringType()),
    T.StructField("meta_error", T.BooleanType()),
    T.StructField("mentions", T.ArrayType(T.StringType())),
])
_PAGE_FIELDS_ARROW = pa.struct([("http_status", pa.int32()), ("title", pa.string()), ("industry", pa.string()),
                                ("title_error", pa.string()), ("meta_error", pa.bool_()), ("mentions", pa.list_(pa.string()))])


#: Bytes of payload whose results are held as Python objects at once.
SLAB_BYTES = 1 << 20


def _slabs(payloads: pa.Array) -> Iterator[list[bytes | None]]:
    """The payloads in lists of about ``SLAB_BYTES``; a larger one is alone."""
    held, size = [], 0
    for payload in payloads:
        value = payload.as_py()
        if held and size + len(value or b"") > SLAB_BYTES:
            yield held
            held, size = [], 0
        held.append(value)
        size += len(value or b"")
    if held:
        yield held


def results(batches: Iterator[pa.Array], read: Callable[[bytes | None], tuple], arrow: pa.StructType) -> Iterator[pa.Array]:
    """What ``read`` finds in each payload, as structs.

    A batch may hold thousands of pages, and a page's words take ten times its
    size as Python objects.  So results are handed on slab by slab: a task
    holds a batch of pages, but never all that was found in them.
    """
    names = [field.name for field in arrow]
    for payloads in batches:
        for slab in _slabs(payloads):
            yield pa.array([dict(zip(names, read(page))) for page in slab], arrow)
        del payloads  # before the next batch is read


def _per_page(read: Callable[[bytes | None], tuple], returns: T.StructType, arrow: pa.StructType, payload: Column) -> Column:
    """The struct of what ``read`` finds in each payload.

    It is marked as nondeterministic, as Spark would else move a later filter
    on a result below it, and read every page a second time for that filter,
    with twice as many Python workers.
    """

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return results(batches, read, arrow)

    found.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(found, returns).asNondeterministic()(payload)


def http_parts(payload: Column) -> Column:
    """struct(http_status, content_type, declared_charset, body, error) of a response block."""
    return _per_page(_http.decode_http, HTTP_PARTS_TYPE, _HTTP_PARTS_ARROW, payload)


def page_fields(payload: Column, find: str | None = None,
                meta_name: str = _html.INDUSTRY_META_NAME) -> Column:
    """struct(http_status, title, industry, title_error, meta_error, mentions) of a response block.

    With ``find`` (a regular expression with one group), ``mentions`` lists
    group 1 of every match in the decoded page text (entities not decoded),
    so only the matches, never the page text, travel back to the JVM.
    """
    pattern = re.compile(find) if find else None

    def read(page: bytes | None) -> tuple:
        parts = _http.decode_http(page)
        if parts.body is None:
            return parts.http_status, None, None, "body_undecodable", None, None
        text = parts.body.decode("utf-8", errors="ignore")
        fields = _html.title_and_industry(text, meta_name)
        found = [m.group(1) for m in pattern.finditer(text)] if pattern else None
        return parts.http_status, fields.title, fields.industry, fields.title_error, fields.meta_error, found

    return _per_page(read, PAGE_FIELDS_TYPE, _PAGE_FIELDS_ARROW, payload)


PAGE_WORDS_TYPE = T.StructType([
    T.StructField("http_status", T.IntegerType()),
    T.StructField("words", T.ArrayType(T.StringType())),
])
_PAGE_WORDS_ARROW = pa.struct([("http_status", pa.int32()), ("words", pa.list_(pa.string()))])


def _words(page: bytes | None) -> tuple[int | None, list[str] | None]:
    parts = _http.decode_http(page)
    return parts.http_status, None if parts.body is None else _html.visible_words(parts.body.decode("utf-8", errors="ignore"))


def page_words(payload: Column) -> Column:
    """struct(http_status, words): lower-cased words of the decoded page's text.

    Markup, scripts and styles are removed; ``words`` is null when the body
    cannot be decoded.
    """
    return _per_page(_words, PAGE_WORDS_TYPE, _PAGE_WORDS_ARROW, payload)
