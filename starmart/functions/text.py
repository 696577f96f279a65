"""Text cleaning as JVM-side column expressions.

Everything here returns a ``Column`` built from Spark's native string
functions, so the cleaning stays inside whole-stage codegen and never
round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` treats as whitespace: the Unicode
# White_Space set plus the four ASCII information separators (U+001C-U+001F),
# as code point ranges.
WHITESPACE_RANGES = [
    (0x0009, 0x000D), (0x001C, 0x0020), (0x0085, 0x0085), (0x00A0, 0x00A0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
]
WHITESPACE_CHARS = "".join(chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL.

    Spark's one-argument ``trim`` only removes the space character, so
    tabs and no-break spaces would survive it; ``btrim`` with the whole set
    is a plain character scan, much cheaper than a regular expression.  Most
    values begin and end with a visible ASCII character, which two comparisons
    tell, and are left as they are.
    """
    c = _col(c)
    last = F.substring(c, -1, 1)
    visible = lambda text: (text >= "!") & (text < "\x7f")
    return F.when(visible(c) & visible(last), c).otherwise(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest.

    ``initcap`` capitalises every word (``Unión Libre``), which is not the
    wanted ``Unión libre``.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def blank_to_null(c: Column | str) -> Column:
    """NULL for values that are empty after stripping whitespace."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def zone_from_region(c: Column | str) -> Column:
    """Zone name of a region: lower-cased, without '-sureste' ('Sur-Sureste' gives 'sur')."""
    return F.replace(F.lower(_col(c)), F.lit("-sureste"), F.lit(""))
