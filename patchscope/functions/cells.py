"""Lenient readers for numeric inventory cells.

Every inventory cell arrives as text. Counts can read ``unknown``, ``nan``,
``3d`` or `` 7 ``; uptimes can read ``400 Days``, ``1 day`` or
``3 days, 4:05:00``. These readers turn such cells into numbers where the
text really is one and into null otherwise, without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchscope.functions.text import WHITESPACE_CLASS, col_of, strip

#: A plain decimal number: optional sign, digits with an optional fraction,
#: optional exponent. ``inf``, ``nan`` and Spark's ``1d``/``1f`` suffixes
#: are not numbers here.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: ``<integer> days`` in any case and spacing, after stripping.
UPTIME_DAYS = rf"(?i)^([+-]?[0-9]+)[{WHITESPACE_CLASS}]*days$"

#: Uptime strictly above this many days marks an old instance.
OLD_AFTER_DAYS = 365


def lenient_number(c: Column | str) -> Column:
    """The cell as a double when its stripped text is a decimal number."""
    s = strip(col_of(c))
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def log_term(number: Column) -> Column:
    """``ln(1 + x)`` for ``x > -1``; null otherwise."""
    return F.when(number > -1, F.log1p(number))


def uptime_days(c: Column | str) -> Column:
    """Whole days of an ``<integer> days`` uptime cell, else null."""
    s = strip(col_of(c))
    digits = F.regexp_extract(s, UPTIME_DAYS, 1)
    return F.when(s.rlike(UPTIME_DAYS), digits.try_cast("long"))


def is_old(days: Column, old_after_days: int = OLD_AFTER_DAYS) -> Column:
    """Uptime above ``old_after_days``; null when the uptime is unknown."""
    return days > F.lit(old_after_days)
