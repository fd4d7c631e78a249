"""Small column builders, all JVM-side built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def floor_div(numer, denom) -> Column:
    """Integer division rounding toward minus infinity (``div`` truncates)."""
    n, d = col_of(numer), lit_or_col(denom)
    return ((n - F.pmod(n, d)) / d).cast("long")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, floored; null if either is null.

    Works on TIMESTAMP_NTZ without a time-zone conversion.
    """
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return floor_div(micros, MICROS_PER_SECOND)


def date_of(ts) -> Column:
    return F.to_date(col_of(ts))


def norm_text(c) -> Column:
    """Trim spaces and lower-case: how client-sent enum strings are compared."""
    return F.lower(F.trim(col_of(c)))


def md5_rank_key(*parts) -> Column:
    """Lower-case hex md5 of the parts joined by ':' -- a stable random order.

    Parts are columns or column names. Unlike ``rand(seed)`` the order does
    not depend on partitioning, so a retried or re-partitioned job draws the
    same sample.
    """
    return F.md5(F.concat_ws(":", *[col_of(p).cast("string") for p in parts]))


def computed_once(value, use) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Spark may put a column's definition wherever the column is used. Inside a
    function that runs for every element of an array it would then be computed
    again for each; the argument of such a function is not.
    """
    return F.transform(F.array(value), use)[0]


def share(numer, denom) -> Column:
    """``numer / denom`` as a double, null when the denominator is 0 or null."""
    d = col_of(denom)
    return F.when(d != 0, col_of(numer).cast("double") / d.cast("double"))


def utc_instant(ntz_col: str) -> Column:
    """A TIMESTAMP for a TIMESTAMP_NTZ wall-clock value read as UTC.

    Watermarks need TIMESTAMP; going through epoch microseconds avoids any
    dependence on the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(ntz_col)))
