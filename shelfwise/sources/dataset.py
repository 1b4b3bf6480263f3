"""Prepared dataset folders: indexed splits, id dictionaries and a metadata document.

Layout under the dataset folder::

    ratings/split=<train|validation|test>/*.parquet   user_id, book_id, user_idx, item_idx, rating
    users/*.parquet                                    user_id, user_idx
    items/*.parquet                                    book_id, item_idx
    metadata/*.json                                    one JSON document, written last

The metadata is written last, so a folder with metadata is complete.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RATINGS = "ratings"
USERS = "users"
ITEMS = "items"
METADATA = "metadata"
# Stated, so that a dataset without rows can be opened too.
SCHEMAS = {RATINGS: "user_id string, book_id string, user_idx long, item_idx long, rating double, split string",
           USERS: "user_id string, user_idx long", ITEMS: "book_id string, item_idx long"}


def write_dataset(output_dir: str, rows: DataFrame, users: DataFrame, items: DataFrame, metadata: dict) -> None:
    """Write the split rows, both dictionaries and, last, the metadata document."""
    spark = rows.sparkSession
    # Each task writes its own rows of every split (the writer sorts a task's rows by split);
    # shuffling by split would send the whole training split through one task.
    (rows.select("user_id", "book_id", "user_idx", "item_idx", "rating", "split")
     .write.mode("overwrite").partitionBy("split").parquet(os.path.join(output_dir, RATINGS)))
    users.write.mode("overwrite").parquet(os.path.join(output_dir, USERS))
    items.write.mode("overwrite").parquet(os.path.join(output_dir, ITEMS))
    doc = spark.createDataFrame([(json.dumps(metadata, sort_keys=True),)], "value string")
    doc.coalesce(1).write.mode("overwrite").text(os.path.join(output_dir, METADATA))


@dataclass
class Dataset:
    """An opened dataset: lazy frames plus the metadata document."""

    ratings: DataFrame
    users: DataFrame
    items: DataFrame
    metadata: dict

    def split(self, name: str) -> DataFrame:
        return self.ratings.where(F.col("split") == F.lit(name))

    @property
    def n_users(self) -> int:
        return int(self.metadata["statistics"]["filtered_users"])

    @property
    def n_items(self) -> int:
        return int(self.metadata["statistics"]["filtered_items"])


def _require(spark: SparkSession, dataset_dir: str, part: str, what: str) -> DataFrame:
    path = os.path.join(dataset_dir, part)
    try:
        return spark.read.schema(SCHEMAS[part]).parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"dataset {what} missing at {path}") from exc


def read_metadata(spark: SparkSession, dataset_dir: str) -> dict:
    path = os.path.join(dataset_dir, METADATA)
    try:
        lines = spark.read.text(path).collect()  # one small document
    except AnalysisException as exc:
        raise FileNotFoundError(f"dataset metadata missing at {path}") from exc
    if not lines:
        raise FileNotFoundError(f"dataset metadata empty at {path}")
    return json.loads(lines[0]["value"])


def open_dataset(spark: SparkSession, dataset_dir: str, check_sizes: bool = True) -> Dataset:
    """Open a prepared dataset; a missing part or split sizes that differ from the metadata are errors."""
    metadata = read_metadata(spark, dataset_dir)
    ratings = _require(spark, dataset_dir, RATINGS, "ratings")
    users = _require(spark, dataset_dir, USERS, "user dictionary")
    items = _require(spark, dataset_dir, ITEMS, "item dictionary")
    ds = Dataset(ratings, users, items, metadata)
    if check_sizes:
        expected = metadata["split_sizes"]
        found = {r["split"]: int(r["n"]) for r in ratings.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        for name, size in expected.items():
            if size > 0 and name not in found:
                raise FileNotFoundError(f"dataset split '{name}' missing in {dataset_dir}")
            if found.get(name, 0) != size:
                raise ValueError(f"split '{name}' has {found.get(name, 0)} rows, metadata says {size}")
    return ds


def dataset_summary(ds: Dataset) -> DataFrame:
    """One row: dictionary sizes, split sizes, sparsity from the metadata and the train mean."""
    spark = ds.ratings.sparkSession
    meta = ds.metadata
    sizes = meta["split_sizes"]
    head = spark.createDataFrame(
        [(int(sizes["train"]), int(sizes["validation"]), int(sizes["test"]),
          float(meta["statistics"]["sparsity"]))],
        "train_size long, val_size long, test_size long, sparsity double")
    dims = ds.users.agg(F.count(F.lit(1)).alias("n_users")).crossJoin(
        ds.items.agg(F.count(F.lit(1)).alias("n_items")))
    mean = ds.split("train").agg(F.avg("rating").alias("train_mean"))
    return dims.crossJoin(head).crossJoin(mean).select(
        "n_users", "n_items", "train_size", "val_size", "test_size", "sparsity", "train_mean")
