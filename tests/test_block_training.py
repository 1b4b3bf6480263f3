"""Mini-batch training against a plain NumPy loop, and what its settings change."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfwise.plans import modeling
from shelfwise.plans.preparation import prepare_from_tables
from shelfwise.session import bucketed


def drawn_ratings(n_users=60, n_items=40, seed=5):
    draw = np.random.default_rng(seed)
    return [(u, i, float(draw.integers(1, 6))) for u in range(n_users) for i in range(n_items) if draw.random() < 0.4]


def frame(spark, rows, models):
    """``models`` maps a model's number to its number of clients."""
    return spark.createDataFrame([(m, u % k, u, i, r) for m, k in models.items() for u, i, r in rows],
                                 "model int, client int, user_idx long, item_idx long, rating double")


def values(trained, model=0):
    return {(r["side"], r["idx"]): np.array([r["bias"], *r["factors"]]) for r in trained.parameters().where(f"model = {model}").collect()}


def test_clients_start_from_stored_values(spark, sf001):
    """Stored item biases of 50 and user biases of 20, far from what one round could reach."""
    prepared = prepare_from_tables(spark, sf001)
    stored = spark.range(40).selectExpr("'item' as side", "id as idx", "50d as bias", "array(1d, 2d) as factors").unionByName(
        spark.range(30).selectExpr("'user' as side", "id as idx", "20d as bias", "array(0d, 0d) as factors")).unionByName(
        spark.range(1).selectExpr("'global' as side", "id as idx", "-60d as bias", "cast(array() as array<double>) as factors"))
    out = modeling.clients_trained_from(stored, prepared, 3).collect()
    assert {r["client_id"] for r in out} == {0, 1, 2}
    for r in out:
        known = {"item": 50 if r["idx"] < 40 else 0, "user": 20 if r["idx"] < 30 else 0, "global": -60}[r["side"]]
        assert abs(r["bias"] - known) < 1 and r["loss"] > 0 and r["num_examples"] > 0
    users = [r["idx"] for r in out if r["side"] == "user"]
    assert len(users) == len(set(users))


def test_approaches_are_scored_alike(spark, sf001):
    rows = {(r["approach"], r["n_clients"]): r for r in modeling.approaches_compared(spark, sf001, (2, 3), epochs=3, rounds=3, n_factors=4).collect()}
    assert set(rows) == {("train_mean", None), ("centralized", None), ("federated", 2), ("federated", 3)}
    n = prepare_from_tables(spark, sf001).dataset.split("test").count()
    assert all(r["n"] == n for r in rows.values()) and rows["centralized", None]["gap_pct"] == 0
    assert all(r["test_rmse"] < rows["train_mean", None]["test_rmse"] for key, r in rows.items() if key[0] != "train_mean")


def test_ratings_in_buckets_are_removed(spark):
    with bucketed(spark.range(10), ["id"], 2) as table:
        files = [f.removeprefix("file://") for f in table.inputFiles()]
        assert files and all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))
