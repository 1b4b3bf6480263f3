"""Laws of the run-store maintenance operators and the history import."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from shelfwise.operators import store as S
from shelfwise.sources import tables


def test_delete_twice_deletes_nothing(spark, sf001):
    runs, metrics = tables.experiments(spark, sf001), tables.metrics(spark, sf001)
    ids = runs.where("status = 'failed'").select("id")
    r1, m1 = S.delete_cascade(runs, metrics, "runs", ids)
    r2, m2 = S.delete_cascade(r1, m1, "runs", ids)
    assert r1.count() == r2.count() and m1.count() == m2.count()
    assert m1.join(ids.withColumnRenamed("id", "experiment_id"), "experiment_id", "left_semi").count() == 0


def test_insert_missing_second_run_copies_nothing(spark, sf001):
    runs = tables.experiments(spark, sf001)
    target = runs.where("status = 'completed'")
    t1, copied1 = S.insert_missing(runs, target)
    t2, copied2 = S.insert_missing(runs, t1)
    assert copied1.count() == runs.count() - target.count() and copied2.count() == 0


def test_upsert_is_idempotent(spark, sf001):
    runs = tables.experiments(spark, sf001)
    source = runs.withColumn("status", F.lit("completed")).withColumn("id", F.concat("id", F.lit("")))
    once = S.upsert_experiments(runs, source)
    twice = S.upsert_experiments(once, source)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_migrated_metrics_round_trip(spark, sf001):
    runs = tables.experiments(spark, sf001)
    migrated = S.migrate_experiments(runs)
    back = migrated.select("id", F.from_json("metrics", "final_rmse double, final_mae double, "
                                                        "training_time_seconds double").alias("m"))
    joined = back.join(runs, "id")
    assert joined.where(~F.col("m.final_rmse").eqNullSafe(F.col("final_rmse"))).count() == 0


def test_register_rejects_out_of_bounds(spark):
    cols = ["experiment", "seed", "client_group", "n_factors", "lr", "weight_decay", "batch_size", "epochs_trained",
            "equivalent_epochs", "num_clients", "num_rounds", "test_rmse", "test_mae", "duration_seconds"]
    rows = [("centralized", "1", "all", "20", "0.02", "0.003", "1024", "8", "8.0", "", "", "0.9", "0.7", "10"),
            ("federated", "2", "all", "20.0", "0.02", "0.003", "64", "4", "8", "5.0", "10", "0.9", "0.7", ""),
            ("federated", "3", "all", "500", "0.02", "0.003", "64", "4", "8", "5", "10", "0.9", "0.7", "1"),
            ("fedprox", "4", "all", "20", "1.5", "0.003", "64", "4", "8", "5", "10", "0.9", "0.7", "1"),
            ("federated", "5", "all", "20", "0.02", "0.003", "64", "4", "8", "", "10", "0.9", "0.7", "1")]
    req = S.requests_from_summaries(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)))
    accepted, rejected = S.register_experiments(req)
    assert accepted.count() == 2 and accepted.select("id").distinct().count() == 2
    assert sorted(r["rule"] for r in rejected.collect()) == ["bad_learning_rate", "bad_n_factors", "unparseable"]


def test_migration_keeps_an_existing_runs_missing_status(spark, sf001):
    migrated = S.migrate_experiments(tables.experiments(spark, sf001))
    target = migrated.limit(1).withColumn("status", F.lit(None).cast("string")).withColumn("started_at", F.lit(None).cast("timestamp_ntz"))
    run = target.first()["id"]
    row = S.upsert_migrated(target, migrated).where(F.col("id") == run).first()
    assert (row["status"], row["started_at"]) == (None, None) and row["updated_at"] is not None
