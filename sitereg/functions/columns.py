"""Column expressions built from Spark's own functions (JVM-side, codegen'd)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the 11 ABN digits in the register's checksum rule; the first
# digit is reduced by one before weighting and the sum must divide by 89.
ABN_WEIGHTS = (10, 1, 3, 5, 7, 9, 11, 13, 15, 17, 19)
ABN_MODULUS = 89


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url, strip_userinfo: bool = False) -> Column:
    """Lower-cased text after '://' up to the next '/', '?', '#' or ':'; null without '://'.

    With ``strip_userinfo`` the authority is cut after its last '@' first, so
    ``https://user:pw@a.com.au/`` gives ``a.com.au``.
    """
    url = _col(url)
    if strip_userinfo:
        authority = F.regexp_extract(url, r"://([^/?#]*)", 1)
        host = F.regexp_extract(authority, r"^(?:.*@)?([^:]*)", 1)
    else:
        host = F.regexp_extract(url, r"://([^/?#:]*)", 1)
    return F.when(url.contains("://"), F.lower(host))


def host_has_suffix(host, suffix: str = ".com.au") -> Column:
    """True when the host equals the suffix without its dot or ends with the suffix."""
    host = _col(host)
    bare = suffix[1:] if suffix.startswith(".") else suffix
    return (host == F.lit(bare)) | host.endswith(F.lit(suffix))


def blank_to_null(c) -> Column:
    """Empty strings count as null."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def abn_without_spaces(abn) -> Column:
    """The ABN with every U+0020 space removed; '' stays '' and null stays null."""
    return F.replace(_col(abn), F.lit(" "), F.lit(""))


def abn_digits(abn) -> Column:
    """The ABN with every U+0020 space removed; null when null or empty."""
    return blank_to_null(F.replace(_col(abn), F.lit(" "), F.lit("")))


def abn_checksum_ok(digits) -> Column:
    """True when 11 ASCII digits pass the register's weighted mod-89 rule."""
    digits = _col(digits)
    terms = [
        (F.substring(digits, i + 1, 1).cast("int") - F.lit(1 if i == 0 else 0)) * F.lit(w)
        for i, w in enumerate(ABN_WEIGHTS)
    ]
    total = reduce(lambda a, b: a + b, terms)
    return digits.rlike(r"\A[0-9]{11}\z") & ((total % F.lit(ABN_MODULUS)) == 0)


def abn_check(abn) -> Column:
    """'missing', 'bad_format', 'bad_checksum' or 'ok' for a raw ABN."""
    digits = abn_digits(abn)
    return (F.when(digits.isNull(), F.lit("missing"))
            .when(~digits.rlike(r"\A[0-9]{11}\z"), F.lit("bad_format"))
            .when(~abn_checksum_ok(digits), F.lit("bad_checksum"))
            .otherwise(F.lit("ok")))


def text_length(c) -> Column:
    """Length in Unicode characters after trailing spaces are removed."""
    return F.length(F.rtrim(_col(c)))
