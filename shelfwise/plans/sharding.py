"""Sharding jobs: split a prepared dataset's training users into clients and check the shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import shards as SH
from shelfwise.plans.preparation import Prepared, prepare_from_tables, prepared_rows
from shelfwise.session import path_exists, work_path
from shelfwise.sources import shards as SS


@dataclass
class Sharded:
    shard_dir: str
    rows: DataFrame
    assignment: DataFrame
    manifest: dict


def shard_dataset(prepared: Prepared, shard_dir: str, k: int = SH.DEFAULT_CLIENTS, seed: int = 42) -> Sharded:
    """Write (or reuse, when dataset, seed and K match) the client shards of a prepared dataset."""
    spark = prepared.dataset.ratings.sparkSession
    existing = SS.read_manifest(spark, shard_dir)
    wanted = {"dataset": prepared.dataset_dir, "seed": seed, "clients": k}
    if not existing or any(existing.get(key) != value for key, value in wanted.items()):
        rows = prepared_rows(prepared)
        assignment = SH.assign_clients(rows.where(F.col("split") == "train"), k, seed)
        routed = SH.route_to_clients(rows, assignment)
        counts = {int(r["client_id"]): int(r["users"]) for r in
                  assignment.groupBy("client_id").agg(F.count(F.lit(1)).alias("users")).collect()}
        manifest = dict(wanted, users_per_client={str(c): n for c, n in sorted(counts.items())},
                        total_users=sum(counts.values()))
        SS.write_shards(shard_dir, routed, assignment, manifest)
        existing = manifest
    rows, assignment = SS.read_shards(spark, shard_dir)
    return Sharded(shard_dir, rows, assignment, existing)


def shards_for(prepared: Prepared, k: int = SH.DEFAULT_CLIENTS, seed: int = 42) -> Sharded:
    """The K client shards of a prepared dataset, reused when they were written before.

    Shards live beside their dataset, named by K and the seed; a folder there
    that holds no matching manifest is left alone and fresh shards are written
    elsewhere.
    """
    spark = prepared.dataset.ratings.sparkSession
    shard_dir = f"{prepared.dataset_dir.rstrip('/')}-shards/clients-{k}-seed-{seed}"
    manifest = SS.read_manifest(spark, shard_dir)
    matches = manifest is not None and manifest.get("dataset") == prepared.dataset_dir \
        and manifest.get("seed") == seed and manifest.get("clients") == k
    if not matches and path_exists(spark, shard_dir):
        shard_dir = work_path(spark, "shards")
    return shard_dataset(prepared, shard_dir, k, seed)


def shard_from_tables(spark: SparkSession, tables_dir: str, k: int = SH.DEFAULT_CLIENTS, seed: int = 42,
                      data_k: int = 20) -> tuple[Prepared, Sharded]:
    """The dataset prepared from the tables and its K client shards."""
    prepared = prepare_from_tables(spark, tables_dir, data_k, seed)
    return prepared, shards_for(prepared, k, seed)


def client_shards(spark: SparkSession, tables_dir: str, k: int = SH.DEFAULT_CLIENTS, seed: int = 42) -> DataFrame:
    """Prepare the interactions, shard the training users into K clients and return the routed rows."""
    _, sharded = shard_from_tables(spark, tables_dir, k, seed)
    return sharded.rows


def client_manifest(spark: SparkSession, tables_dir: str, k: int = SH.DEFAULT_CLIENTS, seed: int = 42) -> DataFrame:
    prepared, sharded = shard_from_tables(spark, tables_dir, k, seed)
    return SH.shard_manifest(sharded.rows, sharded.assignment, prepared_rows(prepared))


def manifest_total_users(spark: SparkSession, manifest: dict) -> DataFrame:
    return spark.createDataFrame([(int(manifest["total_users"]),)], "users long")


def shard_problems(spark: SparkSession, tables_dir: str, k: int = SH.DEFAULT_CLIENTS, seed: int = 42) -> DataFrame:
    """Check the written shards: disjoint clients, every assigned user present, totals as in the manifest."""
    _, sharded = shard_from_tables(spark, tables_dir, k, seed)
    return SH.verify_shards(sharded.rows, sharded.assignment, manifest_total_users(spark, sharded.manifest))


def one_client_ratings(spark: SparkSession, tables_dir: str, client_id: int = 0, k: int = SH.DEFAULT_CLIENTS,
                       seed: int = 42) -> DataFrame:
    _, sharded = shard_from_tables(spark, tables_dir, k, seed)
    return SH.client_ratings(SS.read_client(spark, sharded.shard_dir, client_id), client_id)


def client_balance(spark: SparkSession, tables_dir: str, k: int = SH.DEFAULT_CLIENTS, seed: int = 42) -> DataFrame:
    """How evenly the written shards spread users, train rows and items over the K clients."""
    _, sharded = shard_from_tables(spark, tables_dir, k, seed)
    return SH.shard_balance(sharded.rows, sharded.assignment)
