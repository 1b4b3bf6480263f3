"""Display text: fixed decimals, percentages, ISO timestamps and readable durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, decimals: int) -> Column:
    """Number rounded half away from zero and written with exactly ``decimals`` digits, no grouping."""
    rounded = F.round(value.cast("decimal(38,18)"), decimals)
    return rounded.cast(f"decimal(38,{decimals})").cast("string")


def percent_text(value: Column, decimals: int) -> Column:
    return F.concat(fixed(value, decimals), F.lit("%"))


def iso_timestamp(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS', plus '.ffffff' only when the microseconds are not zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).when(
        micros == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), micros))


def iso_timestamp_full(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff' with all six microsecond digits."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def duration_text(seconds: Column) -> Column:
    """Floored '1h 2m 3s' without leading zero units ('2m 5s', '59s', '1h 0m 7s', '0s')."""
    total = F.floor(seconds).cast("long")
    h = F.floor(total / 3600).cast("long")
    m = F.floor((total % 3600) / 60).cast("long")
    s = (total % 60).cast("long")
    return (
        F.when(seconds.isNull(), F.lit(None))
        .when(h > 0, F.format_string("%dh %dm %ds", h, m, s))
        .when(m > 0, F.format_string("%dm %ds", m, s))
        .otherwise(F.format_string("%ds", s))
    )
