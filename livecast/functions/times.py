"""UTC helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as timestamp_ntz.

    Counted from 1970, because going through local time would lose the hour
    that the end of summer time repeats.
    """
    micros = F.unix_micros(_col(ts)).cast("decimal(20,0)")
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros / 1_000_000).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """Format an instant as 'yyyy-MM-ddTHH:mm:ssZ' in UTC."""
    second = F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))
    clock = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    text = F.format_string("%sT%02d:%02d:%02dZ", utc_date(ts).cast("string"), *clock)
    return F.when(_col(ts).isNotNull(), text)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
