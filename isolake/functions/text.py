"""Missing-value handling and typed casts for text columns landed from tool reports.

Summary files arrive as text; every report writer spells "absent" its own way. The
library keeps SQL NULL internally and writes literal placeholders only at the sinks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" seen in landed summary text (besides a real null).
NA_TOKENS = ["", "NA", "N/A", "null", "NaN", "nan", "NULL", "#N/A"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_null(c) -> Column:
    """NULL when the value is null or one of the NA spellings, else the value."""
    c = _col(c)
    return F.when(~c.isin(NA_TOKENS), c)


def to_double(c) -> Column:
    """Text to double; NA spellings, NaN and non-numbers become NULL."""
    d = na_null(c).try_cast("double")
    return F.when(~F.isnan(d), d)


def to_bigint(c) -> Column:
    """Text to bigint; NA spellings and non-integers become NULL."""
    return na_null(c).try_cast("bigint")


def base_name(c) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(c), "/", -1)


def count_chars(c, chars: str) -> Column:
    """Number of characters of ``c`` that are among ``chars``."""
    c = _col(c)
    return F.length(c) - F.length(F.translate(c, chars, ""))
