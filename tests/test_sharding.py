"""Client sharding: exact sizes, disjoint clients, verification and one client's view."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import shards as SH


def _prepared(spark, users=10):
    rows = []
    for u in range(users):
        rows += [(u, i, 4.0, "train") for i in range(5)]
        rows += [(u, 10 + i, 3.0, "validation") for i in range(2)]
    rows += [(99, 1, 2.0, "validation"), (5, 3, 1.0, "test")]  # a validation-only user; a test row
    return spark.createDataFrame(rows, "user_idx long, item_idx long, rating double, split string")


@pytest.mark.parametrize("k", [1, 3, 5])
def test_clients_are_disjoint_and_exact(spark, k):
    prepared = _prepared(spark)
    assignment = SH.assign_clients(prepared.where("split = 'train'"), k, seed=3)
    sizes = sorted(r["count"] for r in assignment.groupBy("client_id").count().collect())
    q, m = divmod(10, k)
    assert sizes == sorted([q + 1] * m + [q] * (k - m))
    routed = SH.route_to_clients(prepared, assignment)
    assert routed.where("split = 'train'").count() == prepared.where("split = 'train'").count()
    assert routed.where("user_idx = 99").count() == 0 and routed.where("split = 'test'").count() == 0
    assert routed.groupBy("user_idx").agg(F.count_distinct("client_id").alias("c")).where("c > 1").count() == 0


def test_too_many_clients_is_an_error(spark):
    with pytest.raises(ValueError):
        SH.assign_clients(_prepared(spark).where("split = 'train'"), 100)


def test_verify_detects_a_removed_user(spark):
    prepared = _prepared(spark)
    assignment = SH.assign_clients(prepared.where("split = 'train'"), 5, seed=1)
    routed = SH.route_to_clients(prepared, assignment)
    total = spark.createDataFrame([(10,)], "users long")
    assert SH.verify_shards(routed, assignment, total).count() == 0
    damaged = routed.where("user_idx != 4")
    problems = sorted((r["problem"], r["user_idx"]) for r in SH.verify_shards(damaged, assignment, total).collect())
    assert problems == [("count_mismatch", None), ("missing_user", 4)]


def test_manifest_totals(spark):
    prepared = _prepared(spark)
    assignment = SH.assign_clients(prepared.where("split = 'train'"), 3, seed=1)
    routed = SH.route_to_clients(prepared, assignment)
    rows = {r["client_id"]: r for r in SH.shard_manifest(routed, assignment, prepared).collect()}
    total = rows.pop(None)
    assert total["users"] == 10 and total["train_rows"] == 50 and total["val_rows"] == 21
    assert sum(r["users"] for r in rows.values()) == 10
    assert {r["n_items"] for r in rows.values()} == {12}


def test_client_ratings_counts(spark):
    prepared = _prepared(spark)
    assignment = SH.assign_clients(prepared.where("split = 'train'"), 2, seed=1)
    routed = SH.route_to_clients(prepared, assignment)
    mine = SH.client_ratings(routed, 0).collect()
    assert len(mine) == mine[0]["n_rows"] == 35 and mine[0]["n_users"] == 5
    assert SH.client_ratings(routed, 7).count() == 0


def test_shard_balance_matches_brute_force(spark):
    # Hand-built shards: repeated rows, an item shared by clients, a client holding only validation rows.
    shards = [(0, 1, 7, 4.0, "train"), (0, 1, 7, 4.0, "train"), (0, 2, 8, 3.0, "train"),
              (0, 2, 9, 5.0, "validation"), (1, 3, 7, 2.0, "train"), (1, 3, 10, 1.0, "train"),
              (1, 4, 11, 4.0, "train"), (2, 5, 12, 3.0, "validation")]
    assignment = [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2), (6, 2)]
    rows = spark.createDataFrame(shards, "client_id int, user_idx long, item_idx long, rating double, split string")
    assign = spark.createDataFrame(assignment, "user_idx long, client_id int")
    got = {r["client_id"]: r for r in SH.shard_balance(rows, assign).collect()}
    train = [s for s in shards if s[4] == "train"]
    all_items = {s[2] for s in train}
    for c in (0, 1, 2):
        mine = [s for s in train if s[0] == c]
        users = sum(1 for _, a in assignment if a == c)
        r = got[c]
        assert r["users"] == users and r["user_share"] == pytest.approx(users / len(assignment))
        assert r["train_rows"] == len(mine) and r["train_share"] == pytest.approx(len(mine) / len(train))
        items = {s[2] for s in mine}
        assert r["items"] == len(items) and r["item_share"] == pytest.approx(len(items) / len(all_items))
    assert set(got) == {0, 1, 2}
