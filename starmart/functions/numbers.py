"""Numeric parsing and rounding as column expressions.

Reports print shares the way a SQL database rounds exact ``NUMERIC``
values: half away from zero on the exact ratio.  Doing that in doubles
gets ties wrong (23/160 = 14.375 is stored as 14.37499...), so the exact
rounding here works on integers.  The dashboard's display rounding is the
other convention, half to even on a double, and has its own function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip_ws

# Twenty integer digits hold any value that fits a long; eighteen fraction
# digits keep truncation exact for spellings such as ``12.999999999999``.
PARSE_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_truncated(c: Column | str, to: str = "bigint") -> Column:
    """Read stripped text as a decimal number and truncate it toward zero.

    ``'2016.0'`` gives 2016, ``'-3'`` gives -3, and anything that is not a
    number (``'NA'``, ``'s/d'``, empty, NULL) gives NULL.  Parsing through a
    decimal rather than a double keeps ``'NaN'`` and ``'Infinity'`` out.
    """
    as_decimal = strip_ws(c).try_cast(PARSE_DECIMAL)
    return as_decimal.try_cast(to)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent_half_up(num: Column | str, den: Column | str, scale: int) -> Column:
    """100 * num / den rounded half away from zero to ``scale`` places.

    Computed exactly on longs: |q| = (2 * |num| * 100 * 10^scale + |den|)
    div (2 * |den|), with the sign of num / den.  NULL when den is 0 or
    either side is NULL.  Exact for |num| up to about 4e13 at 3 places;
    ANSI mode raises rather than overflow silently beyond that.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    return ratio_half_up(n * F.lit(100), d, scale)


def scaled_half_up(num: Column | str, den: Column | str, scale: int) -> Column:
    """round(num / den * 10^scale), half away from zero, as an exact long.

    The integer quotient floor((2|num| * 10^scale + |den|) / (2|den|)) is
    taken exactly: subtracting the remainder first makes the decimal
    division exact.  NULL when den is 0 or either side is NULL.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    a = F.lit(2) * F.abs(n) * F.lit(10**scale) + F.abs(d)
    b = F.lit(2) * F.abs(d)
    # try_ variants keep a zero denominator from raising under ANSI mode.
    exact = F.try_divide((a - F.try_mod(a, b)).cast("decimal(38,0)"), b.cast("decimal(38,0)"))
    q = exact.cast("long")
    return F.when(d == 0, F.lit(None).cast("long")).otherwise(
        F.when((n < 0) != (d < 0), -q).otherwise(q)
    )


def ratio_half_up(num: Column | str, den: Column | str, scale: int) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as a double."""
    return scaled_half_up(num, den, scale).cast("double") / F.lit(float(10**scale))


def round_half_even(c: Column | str, scale: int) -> Column:
    """Round a double half to even at ``scale`` places, as NumPy does.

    ``rint(x * 10^s) / 10^s`` works on the double as stored, so 1.015
    (stored just below) gives 1.01 and 0.125 gives 0.12.  ``bround``
    rounds the decimal expansion instead and would give 1.02.
    """
    factor = float(10**scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)
