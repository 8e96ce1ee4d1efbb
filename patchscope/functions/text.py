"""Text normalisation for inventory cells.

Inventory exports pad cells with spaces, tabs and no-break spaces and mix
letter case (``' Running '``, ``STOPPED``). Comparisons therefore go
through :func:`norm`: strip every Unicode whitespace character at both ends,
then lower-case. Spark's plain ``trim`` only removes ASCII spaces, so the
character set is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character that Python's ``str.isspace()`` calls whitespace, the set
#: ``str.strip()`` removes. Derived from the rule rather than listed.
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

#: The same set as a regular-expression character class body.
WHITESPACE_CLASS = "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def norm(c: Column | str) -> Column:
    """Stripped and lower-cased text; null stays null."""
    return F.lower(strip(c))
