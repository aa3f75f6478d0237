"""Company-name normalisation.

norm(x): Unicode NFKC, upper case, every run of Unicode whitespace made one
space, trimmed, then one trailing legal suffix removed as a whole word, and
trimmed again.  NFKC has no Spark built-in, so this runs as an Arrow-batched
UDF; everything after it is plain Spark.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Legal suffixes removed from the end of a normalised name, longest first.
LEGAL_SUFFIXES = ("PTY LIMITED", "PTY. LTD.", "PTY LTD", "LIMITED", "LTD")

_SPACES = re.compile(r"\s+")
_SUFFIX = re.compile(r"(?:^|(?<= ))(?:" + "|".join(re.escape(s) for s in LEGAL_SUFFIXES) + r")$")


def normalize_name(name: str | None) -> str | None:
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name).upper()
    text = _SPACES.sub(" ", text).strip()
    text = _SUFFIX.sub("", text, count=1).strip()
    return text


@F.pandas_udf(T.StringType())
def _norm_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def norm_name(col) -> Column:
    """The normalised name; null stays null."""
    return _norm_udf(F.col(col) if isinstance(col, str) else col)


def name_words(norm: Column) -> Column:
    """The set of space-separated words of a normalised name (empty for '' or null)."""
    return F.when(norm.isNull() | (norm == ""), F.array().cast("array<string>")) \
        .otherwise(F.array_distinct(F.split(norm, " ")))
