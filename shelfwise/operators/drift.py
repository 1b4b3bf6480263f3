"""How a refresh of the raw interactions moves the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot(interactions: DataFrame, before: str | None, since: str | None = None) -> DataFrame:
    """The interactions last touched before a time and not before another; a missing time sets no bound."""
    touched = F.coalesce("date_updated", "date_added")
    if before is not None:
        interactions = interactions.where(touched < F.lit(before).cast("timestamp_ntz"))
    return interactions if since is None else interactions.where(touched >= F.lit(since).cast("timestamp_ntz"))


def dataset_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Users, items and ratings that entered or left between two rating sets (user_id, book_id, rating).

    ``before`` and ``after`` count the matching rows.  A user or an item is listed
    if only one set has it, a rating if the two counts differ.
    """
    both = earlier.select("user_id", "book_id", "rating", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        later.select("user_id", "book_id", "rating", F.lit(0).alias("b"), F.lit(1).alias("a")))
    counts = both.groupBy("user_id", "book_id", "rating").agg(F.sum("b").alias("before"), F.sum("a").alias("after"))

    def rows(kind: str, keys: list[str], listed) -> DataFrame:
        cells = [F.col(c) if c in keys else F.lit(None).cast(counts.schema[c].dataType).alias(c)
                 for c in ("user_id", "book_id", "rating")]
        totals = counts if len(keys) == 3 else counts.groupBy(*keys).agg(
            F.sum("before").alias("before"), F.sum("after").alias("after"))
        return totals.where(listed).select(
            F.lit(kind).alias("kind"), *cells, "before", "after",
            F.when(F.col("after") > F.col("before"), F.lit("entered")).otherwise(F.lit("left")).alias("change"))

    one_side = (F.col("before") == 0) | (F.col("after") == 0)
    return (rows("user", ["user_id"], one_side).unionByName(rows("item", ["book_id"], one_side))
            .unionByName(rows("rating", ["user_id", "book_id", "rating"], F.col("before") != F.col("after"))))
