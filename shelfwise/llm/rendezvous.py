"""Shards of records by weighted rendezvous hashing, with DataFrame functions only.

Every shard scores every record from a hash of the record's key and the shard's
number; the highest score wins.  A record's shard thus depends on its key and
the shard list alone, and a new shard takes records only into itself: about its
share of the total weight moves, nothing else does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import cut

_UNIT = float(1 << 53)


def _score(key: Column, shard: int, weight: float) -> Column:
    """``-weight / ln(u)`` for a hash-derived u in (0, 1): the chance to win is the share of the weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return F.lit(-float(weight)) / F.log((bits + F.lit(0.5)) / F.lit(_UNIT))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The winning shard, 0 to ``len(weights) - 1``, for a text key.

    A shard of weight 0 gets nothing.  A NULL key counts as the empty text.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative and hold a positive one")
    key = F.coalesce(key.cast("string"), F.lit(""))
    bids = [F.struct(_score(key, i, w).alias("score"), F.lit(-i).alias("shard"))
            for i, w in enumerate(weights) if w > 0]
    best = F.greatest(*bids) if len(bids) > 1 else bids[0]
    return (-best["shard"]).cast("int")


def number_within_shards(rows: DataFrame, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps, in no promised order.

    Tasks sort their own rows by shard and number them on their own; counts
    per task and shard then give each run of rows its offset.  No task ever
    holds a whole shard.
    """
    low = (1 << 33) - 1
    placed = cut(rows.sortWithinPartitions(shard_col)
                 .withColumn("__at", F.monotonically_increasing_id())
                 .withColumn("__task", F.shiftright("__at", 33).cast("int"))
                 .withColumn("__at", F.col("__at").bitwiseAND(F.lit(low))))
    runs = placed.groupBy("__task", F.col(shard_col).alias("__shard")).agg(
        F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__shard").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("__task").alias("__run_task"), "__shard",
                       (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"))
    return (placed.join(runs, (F.col("__task") == F.col("__run_task")) & (F.col(shard_col) == F.col("__shard")))
            .withColumn(slot_col, F.col("__at") + F.col("__shift"))
            .drop("__at", "__task", "__run_task", "__shard", "__shift"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, and its shard if there were one more.

    NULL text has size 8 and the checksum of the empty text; repeated rows go
    to the same shard and get slots of their own; an empty table gives no rows.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return number_within_shards(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
