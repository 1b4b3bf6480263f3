"""Session helpers: a sensible local session and the shared working folder.

Jobs that must cut lineage (iterative filters, global ranks, training loops)
checkpoint into the folder the cluster names in ``spark.checkpoint.dir``.
That setting is read from the session; only a local session without one gets
a fresh private folder, so nothing on a cluster lands on a machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_SHIPPED: set[str] = set()
_CUTS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # folders written by ``cut``


def local_session(app_name: str = "shelfwise", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be configured (``spark.checkpoint.dir``).  A local
    session without one gets a new private folder under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shelfwise jobs")
        configured = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path (not yet created) under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "shelfwise-work", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system the session can reach."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    The returned frame has a one-step lineage, survives executor loss (the
    files are in the shared folder) and counts cheaply from Parquet footers.
    """
    spark = df.sparkSession
    path = work_path(spark, "cut")
    df.write.parquet(path)
    frame = spark.read.parquet(path)
    _CUTS[frame] = path
    return frame


def discard(*frames: DataFrame) -> None:
    """Remove the files of frames that ``cut`` returned in this process; loops call it for tables they have replaced."""
    for frame in frames:
        path = _CUTS.pop(frame, None)
        if path is not None:
            _remove(frame.sparkSession, path)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made under the checkpoint folder."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def cut_observed(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """``cut`` that also returns aggregates of the written rows, observed during the write itself."""
    spark = df.sparkSession
    path = work_path(spark, "cut")
    seen = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    df.observe(seen, *(measure.alias(name) for name, measure in measures.items())).write.parquet(path)
    frame = spark.read.parquet(path)
    _CUTS[frame] = path
    return frame, seen.get


def cut_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``cut`` that also returns the number of rows written."""
    frame, seen = cut_observed(df, rows=F.count(F.lit(1)))
    return frame, int(seen["rows"])


@contextmanager
def bucketed(df: DataFrame, keys: list[str], buckets: int, *folders: str) -> Iterator[DataFrame]:
    """``df`` as a table in buckets by ``keys``, so later joins and groupings by them move none of its rows.

    Each value of the ``folders`` columns has files of its own, so a filter by them reads no others.
    The files lie in the shared checkpoint folder; the table and its files are removed at the end.
    """
    spark, name, path = df.sparkSession, f"shelfwise_{uuid.uuid4().hex[:12]}", work_path(df.sparkSession, "buckets")
    (df.repartition(buckets, *keys).write.format("parquet").partitionBy(*folders).bucketBy(buckets, *keys)
     .option("path", path).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
        _remove(spark, path)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application.

    Python code that runs inside tasks (the batched ridge solver, the stateful
    stream folds) is pickled as its module and name, so the workers must
    be able to import ``shelfwise``.  The package's modules are zipped on the
    driver and added with ``addPyFile``, which Spark serves to every executor;
    a deployment that already ships the package (``--py-files``, an installed
    wheel) gets the same code again.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="shelfwise-lib-"), "shelfwise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
