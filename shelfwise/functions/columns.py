"""Column helpers.

All helpers return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.

Rounding never goes through a double: a ratio ``n / d`` is rounded half
away from zero to ``s`` places with exact integer arithmetic,
``sign(n*d) * ((2*|n|*10^s + |d|) div (2*|d|)) / 10^s``, on
``decimal(38,0)`` operands. Spark's decimal division keeps only six
fractional digits, which would round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def code(col: str | Column) -> Column:
    """Coded text (status, event type, carrier) trimmed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def _as_whole(c: Column, scale: int) -> Column:
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(_WHOLE)


def _div_half_up(n: Column, d: Column) -> Column:
    """floor((2n + d) / 2d) for non-negative whole decimals, exactly."""
    a = n * F.lit(2) + d
    b = d * F.lit(2)
    return ((a - a % b) / b).cast(_WHOLE)


def _signed_quotient(num: Column, den: Column, places: int, scale: int) -> Column:
    n = _as_whole(num, scale)
    d = _as_whole(den, scale)
    if places:
        n = n * F.lit(10**places)
    q = _div_half_up(F.abs(n), F.abs(d))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed)


def half_up_ratio(num: Column, den: Column, places: int = 2, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``scale`` is the number of decimal places both operands may carry (2 for
    money); they are scaled to whole numbers before dividing. NULL when
    ``den`` is 0 or either side is NULL.
    """
    q = _signed_quotient(num, den, places, scale)
    if places:
        q = (q / F.lit(10**places)).cast(f"decimal(38,{places})")
    return q.cast("double")


def half_up_whole(num: Column, den: Column, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to a whole number, as a long."""
    return _signed_quotient(num, den, 0, scale).cast("long")


def percent_text(num: Column, den: Column) -> Column:
    """``100 * num / den`` as whole-percent text such as ``'42%'``; NULL on a zero denominator."""
    pct = half_up_whole(num * F.lit(100), den)
    return F.concat(pct.cast("string"), F.lit("%"))


def money(col: str | Column) -> Column:
    """An exact decimal amount handed out as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def local_time(text: str) -> Column:
    """A timestamp without time zone from ISO text such as ``2025-09-01`` or ``2025-09-01 00:00:00``.

    Cast from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(text).cast("timestamp_ntz")


def month_key(ts: str | Column) -> Column:
    """``yyyy-MM`` month of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def month_label(ts: str | Column) -> Column:
    """English month label such as ``Sep-2024``."""
    return F.date_format(ts, "MMM-yyyy")


_WHOLE_PATTERN = r"^-?[0-9]+$"


def whole_number(text: Column) -> Column:
    """A JSON field read as text, as a long when it is a whole number, else NULL.

    The field is read as a string so that a JSON number (``3``) and numeric
    text (``"3"``) both arrive as ``'3'``; anything else, including a JSON
    ``null``, a fraction or words, gives NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(_WHOLE_PATTERN), t.try_cast("long"))
