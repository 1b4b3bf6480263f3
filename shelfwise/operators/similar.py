"""Books that the same readers rate alike: exact cosine similarity between all books.

The products of a reader's ratings are added up per pair of books, first among
the readers of one part, then over all parts, so the work follows the pairs of
books that readers have in common, not all pairs of books.  A reader of very
many books is split into pairs of blocks of books, so a task's memory stays bounded.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.prepare import id_dictionary
from shelfwise.session import cut, cut_counted, ship_library

BLOCK = 2048
PART_ROWS = 1_000_000


def centred_ratings(ratings: DataFrame) -> DataFrame:
    """One value per user and book: the mean of repeated ratings less the mean of all of the user's books."""
    own = ratings.groupBy("user_id", "book_id").agg(F.avg("rating").alias("rating"))
    mean = own.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    # Rounding makes the values of a user who rates all books alike exactly 0.
    return own.join(mean, "user_id").select("user_id", "book_id", F.round(F.col("rating") - F.col("mean"), 12).alias("value"))


def _products(key: tuple, rows: pa.Table) -> pa.Table:
    """Per pair of books that a reader of the part has in common: the sum of the products of their values and their readers.

    With two different blocks of books, each pair has one book of either.
    """
    users, items, values, own = (rows.column(c).to_numpy() for c in ("user_idx", "item_idx", "value", "own"))
    order = np.lexsort((items, users))
    users, items, values, own = users[order], items[order], values[order], own[order]
    place, end = np.arange(len(users)), np.searchsorted(users, users, "right")
    start = place + 1  # a book meets the reader's later ones
    first, second = key[1].as_py(), key[2].as_py()
    if first != second:  # a book of the first block meets all of the second, which follow the reader's last one of the first
        begin, before = np.searchsorted(users, users), np.r_[0, np.cumsum(own == first)]
        start = np.where(own == first, begin + before[end] - before[begin], end)
    partners = end - start
    a = np.repeat(place, partners)
    b = np.arange(len(a)) + np.repeat(start - np.r_[0, np.cumsum(partners)[:-1]], partners)
    span = int(items.max()) + 1
    pairs, pair = np.unique(items[a] * span + items[b], return_inverse=True)
    return pa.table({"a": pairs // span, "b": pairs % span, "dot": np.bincount(pair, values[a] * values[b], len(pairs)),
                     "readers": np.bincount(pair, minlength=len(pairs))})


def in_cells(rows: DataFrame, count: int, block: int, part_rows: int) -> DataFrame:
    """The ratings with the cell (part, first, second) in which their books meet the reader's others.

    Only ratings of readers with more than ``block`` books come several times.
    """
    own = F.floor(F.col("item_idx") / F.lit(block)).cast("int")
    read = rows.groupBy("user_idx").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set(own)).alias("blocks"))
    few = F.col("n") <= block
    n_pairs = read.where(few).agg(F.sum(F.col("n") * F.col("n")) / 2).first()[0] or 0
    part = F.pmod(F.xxhash64("user_idx"), F.lit(max(1, math.ceil(count / part_rows), math.ceil(n_pairs / block ** 2))))
    # All books of most readers meet in one cell; of a reader of very many, each two blocks meet in one.
    others = F.when(few, F.array(F.lit(-1))).otherwise(F.col("blocks"))
    return (rows.withColumn("own", own).join(read.select("user_idx", others.alias("others")), "user_idx").withColumn("part", part)
            .withColumn("other", F.explode("others")).withColumn("mine", F.when(F.col("other") < 0, F.col("other")).otherwise(F.col("own")))
            .select("part", F.least("mine", "other").alias("first"), F.greatest("mine", "other").alias("second"), "own", "user_idx", "item_idx", "value"))


def similar_books(ratings: DataFrame, n: int = 10, block: int = BLOCK, part_rows: int = PART_ROWS) -> DataFrame:
    """(book_id, rank, similar_book_id, similarity, readers): per book the ``n`` with the highest similarity above 0.

    The similarity is the cosine of the books' centred ratings over all users, an
    unrated book counting as 0, rounded to 9 decimals.  Ties go to the smaller id as text.
    """
    ship_library(ratings.sparkSession)
    values = cut(centred_ratings(ratings))
    books, users = cut(id_dictionary(values, "book_id", "item_idx")), id_dictionary(values, "user_id", "user_idx")
    rows, count = cut_counted(values.join(books, "book_id").join(users, "user_id").select("user_idx", "item_idx", "value"))
    cells = in_cells(rows, count, block, part_rows)
    pairs = (cells.groupBy("part", "first", "second").applyInArrow(_products, "a long, b long, dot double, readers long")
             .groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("readers").alias("readers")).where("dot > 0"))
    norms = cut(rows.groupBy("item_idx").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm")))
    for side in "ab":
        pairs = pairs.join(norms.select(F.col("item_idx").alias(side), F.col("norm").alias(f"norm_{side}")), side)
    pairs = cut(pairs.select("a", "b", F.round(F.col("dot") / (F.col("norm_a") * F.col("norm_b")), 9).alias("similarity"), "readers")
                .where("similarity > 0"))
    both_ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity", "readers"))
    best = Window.partitionBy("a").orderBy(F.col("similarity").desc(), F.col("b"))  # books are numbered in the order of their ids
    name = lambda idx, column: books.select(F.col("item_idx").alias(idx), F.col("book_id").alias(column))
    return (both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .join(name("a", "book_id"), "a").join(name("b", "similar_book_id"), "b")
            .select("book_id", "rank", "similar_book_id", "similarity", "readers"))
