"""Strict parsing of raw feed text into typed values.

Unparseable input becomes NULL whatever the session's ANSI setting, so a bad
value never fails a job; quality rules decide what happens to such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# An ISO calendar date, alone or followed by 'T' and a time of day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.+)?$"
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(col: Column | str) -> Column:
    """Double value of text that is a plain decimal number once surrounding
    white space is removed; NULL for anything else ('n/a', 'USD 5', '1,234.5')."""
    text = F.trim(_col(col), F.lit(WHITE_SPACE))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_date(col: Column | str) -> Column:
    """Date of text shaped YYYY-MM-DD (optionally followed by 'T' and a time)
    naming a real calendar day; NULL otherwise (2025-02-30, DD/MM/YYYY)."""
    c = _col(col)
    return F.when(c.rlike(ISO_DATE), F.substring(c, 1, 10).try_cast("date"))
