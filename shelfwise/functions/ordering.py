"""Repeatable randomness and scalable ranks.

``seeded_hash`` gives every row a repeatable pseudo-random key from a seed, a
purpose and the row's own key columns, so shuffles, splits and client draws do
not depend on partitioning or row order.

``global_rank`` numbers rows 0..n-1 by an ordering without a single-partition
window: rows are range-partitioned on the ordering (a unique row tag is the
last sort key, so even a third of the table sharing one key is split across
tasks), numbered inside each partition, materialised once so the sampled
range bounds cannot change between actions, and shifted by the counts of the
partitions before them.  Only one number per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut

_LOW_BITS = (1 << 33) - 1


def seeded_hash(seed: int | Column, purpose: str, *keys: Column | str) -> Column:
    """Hex md5 of ``seed:purpose:key1:key2...``; NULL keys hash as empty text."""
    parts = [F.lit(seed).cast("string") if not isinstance(seed, Column) else seed.cast("string"), F.lit(purpose)]
    for key in keys:
        col = F.col(key) if isinstance(key, str) else key
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.md5(F.concat_ws(":", *parts))


def uniform(hex_hash: Column) -> Column:
    """A double in (0, 1) from the first 13 hex digits (52 bits) of a hash."""
    bits = F.conv(F.substring(hex_hash, 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def standard_normal(hex_hash: Column) -> Column:
    """A standard normal draw by Box-Muller from two independent 52-bit uniforms of one md5."""
    u1 = uniform(hex_hash)
    u2 = (F.conv(F.substring(hex_hash, 14, 13), 16, 10).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def _order_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 0-based position of each row in ``order_by`` order over the whole frame.

    Ties in ``order_by`` are broken arbitrarily but consistently (the result is
    materialised), so ranks are always a permutation of 0..n-1.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = "__row_tag"
    tagged = df.withColumn(tag, F.monotonically_increasing_id())
    ordering = _order_cols(order_by) + [F.col(tag)]
    ranged = (
        tagged.repartitionByRange(num_partitions, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("__pos", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col("__pos"), 33))
        .withColumn("__local", F.col("__pos").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("__pos", tag)
    )
    ranged = cut(ranged)
    offsets = (
        ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__offset", F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("__part", "__offset")
    )
    # One row per range partition: bounded by the partition count, safe to broadcast.
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(rank_col, F.col("__local") + F.col("__offset"))
        .drop("__part", "__local", "__offset")
    )


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_col`` within each group in ``order_by`` order, safe for very large groups.

    The rows are ranked once globally by (group, order); the group's first
    global rank, found by an ordinary partial aggregation, is subtracted.  No
    task ever holds a whole group.
    """
    ranked = global_rank(df, [*group_by, *order_by], "__grank", num_partitions)
    starts = ranked.groupBy(*group_by).agg(F.min("__grank").alias("__gstart"))
    return (
        ranked.join(starts, [ranked[g].eqNullSafe(starts[g]) for g in group_by])
        .select(ranked["*"], starts["__gstart"])
        .withColumn(rank_col, (F.col("__grank") - F.col("__gstart") + 1))
        .drop("__grank", "__gstart")
    )
