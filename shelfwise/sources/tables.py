"""Read the project's Parquet tables with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the library's schema for that table.

    Only the schema's columns are selected, so Catalyst prunes every other
    column at the scan and pushes later filters down into it.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def interactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interactions")


def experiments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiments")


def metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metrics")


def run_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_events")


def run_summaries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_summaries")


def run_histories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_histories")


def client_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "client_replies")


def parameters(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "parameters")
