"""The metric log's order: round ascending with NULL rounds last, then record time, then id.

Rows with equal round and time have no order of their own in the log, so the
id breaks the tie.  ``log_key`` is a struct whose natural ordering is log
order, usable with ``max_by`` / ``min_by`` (partial aggregation, no sort).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_key(round_col: str = "round_number", time_col: str = "recorded_at", id_col: str = "id") -> Column:
    return F.struct(
        F.col(round_col).isNull().alias("r_null"),
        F.col(round_col).alias("r"),
        F.col(time_col).alias("t"),
        F.col(id_col).alias("i"),
    )


def log_order(round_col: str = "round_number", time_col: str = "recorded_at", id_col: str = "id") -> list[Column]:
    return [F.col(round_col).asc_nulls_last(), F.col(time_col).asc(), F.col(id_col).asc()]


def last_in_log(value: Column | str, **kw) -> Column:
    """Value of the latest row in log order (an aggregate)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, log_key(**kw))


def first_in_log(value: Column | str, **kw) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(v, log_key(**kw))
