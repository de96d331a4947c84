"""Exact arithmetic and UTC conversions as Spark column expressions.

Spark's decimal `avg` is already rounded to a few places and decimal `div` returns a
wrapping bigint, so averages here are rebuilt from an exact sum and count. Dates and
ISO text are derived from epoch seconds, so they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `$` would also match before a final line break.
DIGITS_PATTERN = r"^[0-9]+(?![\s\S])"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, d: Column) -> Column:
    """Exact floor of x / d for decimals with d > 0, as decimal(38,0)."""
    return ((x - F.pmod(x, d)) / d).cast("decimal(38,0)")


def round_half_up_ratio(total: str | Column, count: str | Column, scale: int = 0) -> Column:
    """total / count rounded to `scale` decimals with halves up, computed exactly.

    With x = 2 * 10^scale * total + count the result is floor(x / (2 * count)) / 10^scale,
    so no intermediate value is rounded. Null when count is zero or null.
    """
    t = _col(total).cast("decimal(38,0)")
    n = _col(count).cast("decimal(20,0)")
    two_n = (n * F.lit(2)).cast("decimal(21,0)")
    x = (t * F.lit(2 * 10**scale) + n).cast("decimal(38,0)")
    q = floor_div(x, two_n)
    out = q if scale == 0 else (q / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    return F.when(n > 0, out)


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    e = epoch_seconds(ts)
    return F.date_from_unix_date(((e - F.pmod(e, F.lit(86400))) / 86400).cast("int"))


def utc_date_of_epoch(seconds: str | Column) -> Column:
    e = _col(seconds).cast("bigint")
    return F.date_from_unix_date(((e - F.pmod(e, F.lit(86400))) / 86400).cast("int"))


def utc_iso_text(ts: str | Column) -> Column:
    """An instant as 'YYYY-MM-DDTHH:MM:SS.000Z' in UTC, whatever the session time zone."""
    e = epoch_seconds(ts)
    ntz = F.timestamp_add("SECOND", e, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.concat(F.regexp_replace(ntz.cast("string"), " ", "T"), F.lit(".000Z"))


def digits_or_null(text: str | Column) -> Column:
    """Canonical decimal digits (no leading zeros, '0' for zero), null for anything else."""
    t = _col(text)
    return F.when(t.rlike(DIGITS_PATTERN), F.regexp_replace(t, "^0+(?=.)", ""))
