"""Streams equal their batch counterparts, also when the input arrives in several batches and runs restart."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import Row
from pyspark.sql import functions as F
from shelfwise.sources import tables
from shelfwise.streaming import metric_streams as MS
from tests.compare import rows_of_spark, _key


def _same(a, b):
    b = b.select(*a.columns)
    return sorted(rows_of_spark(a), key=_key) == sorted(rows_of_spark(b), key=_key)


def _split_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order`` (one arrival batch per file)."""
    ranked = df.withColumn("__part", F.ntile(parts).over(__import__("pyspark").sql.Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(1, parts + 1)]


def _stage(spark, files, upto, folder):
    """Make the first ``upto`` batches visible in one source folder."""
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"batch{i}.parquet")
        if not os.path.exists(target):
            spark.read.parquet(f).coalesce(1).write.parquet(os.path.join(folder, f"_tmp{i}"))
            data = [x for x in os.listdir(os.path.join(folder, f"_tmp{i}")) if x.endswith(".parquet")][0]
            os.rename(os.path.join(folder, f"_tmp{i}", data), target)


def test_metric_stream_restart_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    metrics, runs = tables.metrics(spark, sf001), tables.experiments(spark, sf001)
    files = _split_files(metrics, os.path.join(work, "parts"), 3, ["recorded_at", "id"])
    src = os.path.join(work, "src")
    os.makedirs(src)
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    _stage(spark, files, 1, src)
    MS.stream_metrics(spark, src, runs, sink, ck, max_files_per_trigger=1)
    _stage(spark, files, 3, src)
    out = MS.stream_metrics(spark, src, runs, sink, ck, max_files_per_trigger=1)  # restart from the checkpoint
    expected = metrics.join(runs.select(F.col("id").alias("experiment_id")), "experiment_id", "left_semi")
    assert _same(out, expected)


def test_curve_stream_restart_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    metrics, runs = tables.metrics(spark, sf001), tables.experiments(spark, sf001)
    files = _split_files(metrics, os.path.join(work, "parts"), 3, ["id"])
    src = os.path.join(work, "src")
    os.makedirs(src)
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    _stage(spark, files, 2, src)
    MS.stream_curves(spark, src, runs, sink, ck, max_files_per_trigger=1)
    _stage(spark, files, 3, src)
    out = MS.stream_curves(spark, src, runs, sink, ck, max_files_per_trigger=1)
    assert _same(out, MS.batch_curves(metrics, runs))


EVENT = {"experiment_id": "r1", "event_id": 0, "seq": 0, "kind": "step", "step": None, "epoch": None, "round": None, "total_epochs": None,
         "total_rounds": None, "rmse": None, "mae": None, "seconds": None, "at": dt.datetime(2026, 1, 1)}


def _events(*changes):
    """Made-up events of one centralized run."""
    return [Row(**(EVENT | {"event_id": n, "seq": n} | change)) for n, change in enumerate(changes, 1)]
