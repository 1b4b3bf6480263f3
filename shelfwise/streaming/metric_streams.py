"""Streaming metric appends and live learning curves.

Both read the metric log as a stream of arriving rows and keep only rows of
known runs (a stream-static semi-join against the run table).  Progress is
checkpointed, so a restart after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.operators.metric_log import METRIC_COLUMNS
from shelfwise.streaming.common import keyed_update_sink, read_latest, read_stream, run_available

CURVE_KEYS = ["experiment_id", "name", "context", "round_number"]
CURVE_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("context", T.StringType()), T.StructField("round_number", T.IntegerType()),
    T.StructField("value", T.DoubleType()), T.StructField("recorded_at", T.TimestampNTZType()),
])
CURVE_UPDATE_SCHEMA = T.StructType(list(CURVE_SCHEMA.fields) + [T.StructField("id", T.LongType())])


def known_runs(stream: DataFrame, experiments: DataFrame) -> DataFrame:
    return stream.join(experiments.select(F.col("id").alias("experiment_id")), "experiment_id", "left_semi")


def stream_metrics(spark: SparkSession, metrics_path: str, experiments: DataFrame, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving metric rows of known runs to the Parquet log at ``sink``; return the log."""
    rows = known_runs(read_stream(spark, metrics_path, schemas.METRICS, max_files_per_trigger), experiments)
    run_available(rows.select(*METRIC_COLUMNS).writeStream.format("parquet").option("path", sink)
                  .outputMode("append"), checkpoint)
    return spark.read.schema(schemas.METRICS).parquet(sink)


def curve_updates(rows: DataFrame) -> DataFrame:
    """Per cell, the value and time of the row latest by (recorded_at, id): a streaming-safe aggregate."""
    latest = rows.where(F.col("round_number").isNotNull()).groupBy(*CURVE_KEYS).agg(
        F.max_by(F.struct("value", "recorded_at", "id"), F.struct("recorded_at", "id")).alias("l"))
    return latest.select(*CURVE_KEYS, F.col("l.value").alias("value"), F.col("l.recorded_at").alias("recorded_at"),
                         F.col("l.id").alias("id"))


def stream_curves(spark: SparkSession, metrics_path: str, experiments: DataFrame, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one live value per (run, name, context, round); a repeated point replaces an earlier one."""
    rows = known_runs(read_stream(spark, metrics_path, schemas.METRICS, max_files_per_trigger), experiments)
    run_available(curve_updates(rows).writeStream.outputMode("update").foreachBatch(keyed_update_sink(sink)),
                  checkpoint)
    return read_latest(spark, sink, CURVE_KEYS, ["recorded_at", "id"], CURVE_UPDATE_SCHEMA).select(
        *CURVE_KEYS, "value", "recorded_at")


def batch_curves(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """The same curves computed over a whole table at once."""
    return curve_updates(known_runs(metrics, experiments)).select(*CURVE_KEYS, "value", "recorded_at")
