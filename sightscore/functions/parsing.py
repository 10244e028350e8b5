"""Parsing of raw export text into typed values.

Malformed text never fails a job: it becomes null, as a lenient cast would.
Spark 4 runs with ANSI casts on, so every conversion goes through
``try_cast`` / ``try_to_date`` instead of changing the session.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightscore.config import DATE_FORMAT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing spaces removed; a blank value becomes ''."""
    return F.trim(_col(c))


# Decimal numbers, NaN and infinity. A cast alone would also take '3d', '5f' and hexadecimal text.
_NUMBER = r"(?i)^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"


def to_double(c: str | Column) -> Column:
    """Double, or null for empty or non-numeric text ('NaN' and 'inf' parse)."""
    # Extracting the match keeps nulls null, so comparisons still push "is not null" into the scan.
    return F.regexp_extract(_col(c), _NUMBER, 0).try_cast("double")


def to_count(c: str | Column, sentinels: tuple[str, ...] = ("X",)) -> Column:
    """Bird count: trimmed text as a double; empty, sentinel or non-numeric is null.

    'X' marks a taxon seen but not counted, so it carries no count.
    """
    t = trimmed(c)
    return F.when(t.isin(*sentinels), F.lit(None).cast("double")).otherwise(
        to_double(t)
    )


def to_flag(c: str | Column) -> Column:
    """0/1 style flag read as a number and truncated to int ('1.0' is 1).

    Non-numeric text, NaN and values outside the int range become null.
    """
    return to_double(c).try_cast("int")


def _pattern_regex(fmt: str) -> str:
    """Regex accepting exactly the digits a numeric date pattern writes."""
    out = []
    for ch in fmt:
        out.append("[0-9]" if ch.isalpha() else re.escape(ch))
    return "^" + "".join(out) + "$"


def strict_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Date when the trimmed text is a real calendar date written exactly as
    ``fmt`` (every field zero-padded, nothing before or after); else null."""
    t = trimmed(c)
    return F.when(t.rlike(_pattern_regex(fmt)), F.try_to_date(t, fmt))
