"""Sharding the training users into K disjoint, near-equal clients.

The distinct train users are ranked by a seeded hash (a global range rank, no
single-task window) and cut into K consecutive chunks: with n users,
q = n div K and m = n mod K, the first m clients get q + 1 users and the rest
q.  Rows follow their user with an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ordering import global_rank, seeded_hash

DEFAULT_CLIENTS = 2


def client_of_rank(rank: F.Column, n: int, k: int) -> F.Column:
    """Client of the 0-based rank ``rank`` among ``n`` users cut into ``k`` consecutive chunks."""
    q, m = divmod(n, k)
    big = m * (q + 1)
    return F.when(rank < F.lit(big), F.floor(rank / F.lit(q + 1))).otherwise(
        F.lit(m) + F.floor((rank - F.lit(big)) / F.lit(max(q, 1)))).cast("int")


def assign_clients(train_rows: DataFrame, k: int = DEFAULT_CLIENTS, seed: int = 42) -> DataFrame:
    """(user_idx, client_id) for every distinct train user; K larger than the user count is an error."""
    if k < 1:
        raise ValueError("the number of clients must be positive")
    users = train_rows.select("user_idx").distinct()
    keyed = users.withColumn("__h", seeded_hash(seed, "client", "user_idx"))
    ranked = global_rank(keyed, [F.col("__h").asc(), F.col("user_idx").asc()], "__r")
    n = ranked.count()
    if k > n:
        raise ValueError(f"cannot split {n} users into {k} clients")
    return ranked.select("user_idx", client_of_rank(F.col("__r"), n, k).alias("client_id"))


def route_to_clients(prepared: DataFrame, assignment: DataFrame) -> DataFrame:
    """Train and validation rows tagged with their user's client; rows of unassigned users are dropped."""
    rows = prepared.where(F.col("split").isin("train", "validation"))
    return rows.join(assignment, "user_idx").select(
        "client_id", F.col("user_idx").cast("long"), F.col("item_idx").cast("long"),
        F.col("rating").cast("double"), "split")


def shard_manifest(shards: DataFrame, assignment: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per client and in total: users, train and validation rows, item count and train mean.

    The total row's validation count is taken before the rows of users absent
    from train were dropped; the item count is the largest item index over all
    train and validation rows plus one.
    """
    tv = prepared.where(F.col("split").isin("train", "validation"))
    totals = tv.agg(
        (F.max("item_idx") + 1).cast("long").alias("n_items"),
        F.count_if(F.col("split") == "validation").alias("__val_all"),
        F.avg(F.when(F.col("split") == "train", F.col("rating"))).alias("__train_mean"))
    users = assignment.groupBy("client_id").agg(F.count(F.lit(1)).alias("users"))
    rows = shards.groupBy("client_id").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "validation").alias("val_rows"),
        F.avg(F.when(F.col("split") == "train", F.col("rating"))).alias("train_mean"))
    per_client = users.join(rows, "client_id", "left").select(
        F.col("client_id").cast("int"), F.col("users").cast("long"),
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce("val_rows", F.lit(0)).cast("long").alias("val_rows"), "train_mean")
    # totals is a single row
    per_client = per_client.crossJoin(F.broadcast(totals.select("n_items")))
    total = per_client.agg(F.sum("users").alias("users"), F.sum("train_rows").alias("train_rows")).crossJoin(
        totals).select(
        F.lit(None).cast("int").alias("client_id"), F.col("users").cast("long"), F.col("train_rows").cast("long"),
        F.col("__val_all").cast("long").alias("val_rows"), "n_items", F.col("__train_mean").alias("train_mean"))
    return per_client.select("client_id", "users", "train_rows", "val_rows", "n_items", "train_mean").unionByName(total)


def verify_shards(shards: DataFrame, assignment: DataFrame, manifest_users: DataFrame) -> DataFrame:
    """One row per problem: a user in two clients, an assigned user without rows, or a user-count mismatch.

    ``manifest_users`` is a one-row frame with the manifest's total ``users``.
    """
    holders = shards.groupBy("user_idx").agg(F.sort_array(F.collect_set("client_id")).alias("clients"))
    two = holders.where(F.size("clients") > 1).select(
        F.lit("user_in_two_clients").alias("problem"), F.col("user_idx").cast("long"),
        F.col("clients").cast("array<int>"))
    missing = assignment.select("user_idx").join(shards.select("user_idx"), "user_idx", "left_anti").select(
        F.lit("missing_user").alias("problem"), F.col("user_idx").cast("long"),
        F.array().cast("array<int>").alias("clients"))
    distinct_users = shards.agg(F.count_distinct("user_idx").alias("__found"))
    mismatch = distinct_users.crossJoin(manifest_users.select(F.col("users").alias("__expected"))).where(
        F.col("__found") != F.col("__expected")).select(
        F.lit("count_mismatch").alias("problem"), F.lit(None).cast("long").alias("user_idx"),
        F.array().cast("array<int>").alias("clients"))
    return two.unionByName(missing).unionByName(mismatch)


def client_ratings(shards: DataFrame, client_id: int) -> DataFrame:
    """One client's train and validation rows with its row and user counts on every row."""
    mine = shards.where(F.col("client_id") == F.lit(client_id))
    counts = mine.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_idx").alias("n_users"))
    # one-row aggregate
    return mine.crossJoin(F.broadcast(counts)).select(
        F.col("user_idx").cast("long"), F.col("item_idx").cast("long"), F.col("rating").cast("double"), "split",
        "n_rows", "n_users")


def shard_balance(shards: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per client: users, train rows and distinct train items, each also as a share of the whole.

    Near-equal user counts can still leave uneven data: a client of heavy
    readers holds more rows, and a client's item coverage decides how much of
    the item side it can update.  ``item_share`` is the client's distinct
    train items over the distinct train items of all clients.
    """
    train = shards.where(F.col("split") == "train")
    users = assignment.groupBy("client_id").agg(F.count(F.lit(1)).alias("users"))
    per_client = train.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("train_rows"), F.count_distinct("item_idx").alias("items"))
    totals = train.agg(F.count(F.lit(1)).alias("__rows"), F.count_distinct("item_idx").alias("__items")).crossJoin(
        assignment.agg(F.count(F.lit(1)).alias("__users")))
    # totals is one row
    joined = users.join(per_client, "client_id", "left").crossJoin(F.broadcast(totals))
    rows = F.coalesce(F.col("train_rows"), F.lit(0)).cast("long")
    items = F.coalesce(F.col("items"), F.lit(0)).cast("long")
    return joined.select(
        F.col("client_id").cast("int"), F.col("users").cast("long"),
        F.try_divide(F.col("users").cast("double"), F.col("__users")).alias("user_share"),
        rows.alias("train_rows"),
        F.when(F.col("__rows") > 0, F.try_divide(rows.cast("double"), F.col("__rows"))).alias("train_share"),
        items.alias("items"),
        F.when(F.col("__items") > 0, F.try_divide(items.cast("double"), F.col("__items"))).alias("item_share"))
