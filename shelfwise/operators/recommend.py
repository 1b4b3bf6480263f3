"""Top books per reader from a trained factor model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.model import sides
from shelfwise.session import ship_library

BLOCK = 4096


def _best_of_block(n: int):
    """Scores of a block of users against a block of items: each user's ``n`` best unrated ones, ties included."""

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        users = rows[rows.item_idx < 0].sort_values("user_idx")
        items = rows[rows.user_idx < 0].sort_values("item_idx")
        rated = rows[(rows.user_idx >= 0) & (rows.item_idx >= 0)]
        if users.empty or items.empty:
            return pd.DataFrame({"user_idx": [], "item_idx": [], "predicted": []})
        user_idx, item_idx = users.user_idx.to_numpy(), items.item_idx.to_numpy()
        scores = users.bias.to_numpy()[:, None] + items.bias.to_numpy()[None, :]
        for p, q in zip(np.stack(users.factors).T, np.stack(items.factors).T):
            scores += p[:, None] * q  # summed in one order everywhere, so that equal books tie exactly
        scores[np.searchsorted(user_idx, rated.user_idx), np.searchsorted(item_idx, rated.item_idx)] = -np.inf
        top = min(n, len(items))
        least = np.partition(scores, -top, axis=1)[:, -top]
        user, item = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        return pd.DataFrame({"user_idx": user_idx[user], "item_idx": item_idx[item], "predicted": scores[user, item]})

    return score


def recommend(model: DataFrame, rated: DataFrame, books: DataFrame, n: int = 10, block: int = BLOCK) -> DataFrame:
    """(user_idx, rank, book_id, predicted): per user of the model, the ``n`` unrated books predicted highest.

    ``rated`` has the (user_idx, item_idx) pairs to leave out, ``books`` the
    (item_idx, book_id) names; ties go to the smaller book_id.  Users and items are
    scored block against block, so a task holds one block of
    each whatever the model's size, and only each block's best rows are shuffled.
    """
    ship_library(model.sparkSession)
    mu, users, items = sides(model)
    last = model.where("side in ('user', 'item')").groupBy().agg(
        F.max(F.when(F.col("side") == "user", F.col("idx"))).alias("u"),
        F.max(F.when(F.col("side") == "item", F.col("idx"))).alias("i")).first()
    block_of = lambda c: F.floor(F.col(c) / F.lit(block))
    every = lambda idx: F.explode(F.sequence(F.lit(0).cast("long"), F.lit((idx or 0) // block).cast("long")))
    none = F.lit(-1).cast("long")
    rows = (
        users.crossJoin(F.broadcast(mu)).select(  # one row
            block_of("user_idx").alias("ub"), F.col("user_idx"), none.alias("item_idx"),
            (F.col("b_u") + F.col("mu")).alias("bias"), F.col("p_u").alias("factors"))
        .withColumn("ib", every(last["i"]))
        .unionByName(items.select(block_of("item_idx").alias("ib"), none.alias("user_idx"), "item_idx",
                                  F.col("b_i").alias("bias"), F.col("q_i").alias("factors"))
                     .withColumn("ub", every(last["u"])))
        .unionByName(rated.select(F.col("user_idx").cast("long"), F.col("item_idx").cast("long")).distinct().select(
            block_of("user_idx").alias("ub"), block_of("item_idx").alias("ib"), "user_idx", "item_idx",
            F.lit(None).cast("double").alias("bias"), F.lit(None).cast("array<double>").alias("factors"))))
    best = rows.groupBy("ub", "ib").applyInPandas(_best_of_block(n), "user_idx long, item_idx long, predicted double")
    order = Window.partitionBy("user_idx").orderBy(F.col("predicted").desc(), F.col("book_id").asc())
    return (best.join(books, "item_idx").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("user_idx", F.col("rank").cast("int"), "book_id", "predicted"))
