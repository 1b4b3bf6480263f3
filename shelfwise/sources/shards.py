"""Client shard folders.

Layout::

    rows/client_id=<c>/split=<train|validation>/*.parquet   user_idx, item_idx, rating
    assignment/*.parquet                                      user_idx, client_id
    manifest/*.json                                           seed, clients, source dataset, counts (written last)

Writing replaces the whole folder.  Existing shards are reused only when the
manifest names the same dataset, seed and client count.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.session import path_exists

ROWS = "rows"
ASSIGNMENT = "assignment"
MANIFEST = "manifest"


def read_manifest(spark: SparkSession, shard_dir: str) -> dict | None:
    """The manifest of a shard folder, or None when there is none (shards not written, or incomplete)."""
    path = os.path.join(shard_dir, MANIFEST)
    if not path_exists(spark, path):
        return None
    try:
        lines = spark.read.text(path).collect()  # one small document
    except AnalysisException:
        return None
    return json.loads(lines[0]["value"]) if lines else None


def write_shards(shard_dir: str, routed: DataFrame, assignment: DataFrame, manifest: dict) -> None:
    spark = routed.sparkSession
    # No shuffle by (client, split): one task per client would hold a whole client's rows.
    (routed.write.mode("overwrite")
     .partitionBy("client_id", "split").parquet(os.path.join(shard_dir, ROWS)))
    assignment.write.mode("overwrite").parquet(os.path.join(shard_dir, ASSIGNMENT))
    doc = spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string")
    doc.coalesce(1).write.mode("overwrite").text(os.path.join(shard_dir, MANIFEST))


def read_shards(spark: SparkSession, shard_dir: str) -> tuple[DataFrame, DataFrame]:
    """(rows with client_id and split, assignment)."""
    rows = spark.read.parquet(os.path.join(shard_dir, ROWS)).select(
        F.col("client_id").cast("int"), F.col("user_idx").cast("long"), F.col("item_idx").cast("long"),
        F.col("rating").cast("double"), F.col("split").cast("string"))
    assignment = spark.read.parquet(os.path.join(shard_dir, ASSIGNMENT))
    return rows, assignment


def read_client(spark: SparkSession, shard_dir: str, client_id: int) -> DataFrame:
    """One client's rows; the partition filter prunes every other client's folder."""
    rows, _ = read_shards(spark, shard_dir)
    return rows.where(F.col("client_id") == F.lit(client_id))
