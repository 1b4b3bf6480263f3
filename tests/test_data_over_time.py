"""Datasets that are brought up to date, models tested on later ratings, clients of alike readers, books rated alike."""

import random

from pyspark.sql import functions as F

from shelfwise.operators.drift import snapshot
from shelfwise.operators.similar import in_cells, similar_books
from shelfwise.plans import modeling, preparation
from shelfwise.session import work_path
from shelfwise.sources import tables
from tests.compare import assert_same_rows

COLUMNS = ["user_id", "book_id", "user_idx", "item_idx", "rating", "split"]


def test_refresh_keeps_known_rows_and_equals_a_new_dataset_without_any(spark, sf001):
    whole = preparation.prepared_rows(preparation.prepare_from_tables(spark, sf001)).select(*COLUMNS)
    first = preparation.refreshed_dataset(spark, sf001, before="1900-01-01")
    assert first.where("not is_new").count() == 0
    assert_same_rows(first.select(*COLUMNS), whole)

    earlier = preparation.prepare_dataset(snapshot(tables.interactions(spark, sf001), "2026-04-01"),
                                          work_path(spark, "dataset"), smallest=False).dataset
    later = preparation.refresh_dataset(tables.interactions(spark, sf001), earlier, work_path(spark, "dataset"))
    assert_same_rows(later.where("not is_new").select(*COLUMNS), earlier.ratings.select(*COLUMNS))
    assert_same_rows(later.select("user_id", "book_id", "rating"), whole.select("user_id", "book_id", "rating"))


def test_later_ratings_leave_a_backtest_as_it_was(spark, sf001, tmp_path):
    cuts = ("2026-04-01", "2026-05-01")
    both = modeling.backtested_model(spark, sf001, cuts, epochs=1).collect()
    known = snapshot(tables.interactions(spark, sf001), cuts[1])
    known.write.parquet(str(tmp_path / "interactions.parquet"))
    again = modeling.backtested_model(spark, str(tmp_path), cuts, epochs=1).collect()
    assert again[0][:3] == both[0][:3]
    assert abs(again[0]["test_rmse"] - both[0]["test_rmse"]) < 1e-9
    assert (again[1]["n_test"], again[1]["test_rmse"]) == (0, None)


def test_clients_of_alike_readers_have_the_sizes_of_random_ones(spark, sf001):
    rows = [r for r in modeling.client_skew_compared(spark, sf001, clients=3, rounds=1).collect() if r["client_id"] is not None]
    users = lambda name: [r["n_users"] for r in sorted(rows, key=lambda r: r["client_id"]) if r["sharding"] == name]
    means = [r["train_mean"] for r in sorted(rows, key=lambda r: r["client_id"]) if r["sharding"] == "by_rating"]
    assert users("random") == users("by_rating") and len(means) == 3 and means == sorted(means)


def test_similar_books_do_not_depend_on_blocks(spark):
    draw = random.Random(5)
    rows = [(f"u{draw.randrange(30)}", f"b{draw.randrange(25)}", float(draw.randint(1, 5))) for _ in range(400)]
    rows += [("same", f"b{i}", 3.3) for i in range(9)] + [("same", "only", 3.3)]  # a reader who rates all alike
    ratings = spark.createDataFrame(rows, "user_id string, book_id string, rating double").repartition(3)
    whole = similar_books(ratings)
    assert_same_rows(whole, similar_books(ratings, block=7, part_rows=60))
    assert whole.where((F.col("book_id") == "only") | (F.col("similar_book_id") == "only")).count() == 0
    assert similar_books(ratings.where("false")).count() == 0


def test_ratings_of_ordinary_readers_are_sent_once(spark):
    """However many books there are, only readers of more than a block of them are split."""
    rows = [(u, 40 * u + i, 1.0) for u in range(20) for i in range(4)] + [(99, 10 * i, 1.0) for i in range(12)]
    cells = in_cells(spark.createDataFrame(rows, "user_idx long, item_idx long, value double"), len(rows), 10, 1000)
    assert cells.where("user_idx < 99").count() == 80
    assert cells.where("user_idx = 99").count() == 12 * 12  # each of its blocks holds one book
