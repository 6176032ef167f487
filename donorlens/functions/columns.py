"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_micros_literal(iso_utc: str) -> int:
    """Microseconds since the epoch of an ISO timestamp taken as UTC."""
    from datetime import datetime, timezone

    moment = datetime.fromisoformat(iso_utc)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * 1_000_000 + moment.microsecond


def fallback_year(*dates: str | Column) -> Column:
    """Year of the first non-NULL date among ``dates``."""
    return F.year(F.coalesce(*[F.col(d) if isinstance(d, str) else d for d in dates]))


def rounded_percent(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half up (away from zero) to ``scale`` places, exactly.

    Integer operands are kept integral: the result is computed as an
    integral quotient, so no double or intermediate decimal rounding occurs.
    NULL when the denominator is 0 or NULL.
    """
    num = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    den = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("long")
    factor = 100 * 10**scale
    scaled = num * F.lit(factor)
    sign = F.signum(scaled) * F.signum(den)
    top = F.abs(scaled) * 2 + F.abs(den)
    bottom = F.abs(den) * 2
    # top - (top mod bottom) is an exact multiple of bottom: an exact integral quotient.
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    units = magnitude * sign.cast("long")
    value = units.cast(f"decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(den != 0, value.cast(f"decimal(20,{scale})"))


def strip_blanks(col: str | Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", "")


def row_hash_unit(seed: int, *parts: str | Column) -> Column:
    """A reproducible pseudo-random number in [0, 1) from ``seed`` and row values."""
    cols = [F.lit(seed)] + [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
