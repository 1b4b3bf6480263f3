"""Small hand-checked cases and laws of rating preparation."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import prepare as P


def ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id string, book_id string, rating string")


def test_explicit_ratings_keep_positive_only(spark):
    df = ratings(spark, [("u", f"b{i}", r) for i, r in enumerate(["0", "1", "5", "0", "0", "3", "2"])])
    assert P.explicit_ratings(df).count() == 4


def test_rejection_reasons_cover_every_row(spark):
    raw = [" 4 ", "4.0", "", None, "NaN", "infinity", "n/a", "five", "-1", "0", "6", "\t3\n", "1e1"]
    df = ratings(spark, [("u", f"b{i}", r) for i, r in enumerate(raw)])
    reasons = {r["raw_rating"]: r["reason"] for r in P.reject_ratings(df).collect()}
    assert reasons == {"": "missing", None: "missing", "NaN": "unparseable", "infinity": "unparseable",
                       "n/a": "unparseable", "five": "unparseable", "-1": "not_positive", "0": "not_positive"}
    assert P.explicit_ratings(df).count() + len(reasons) == len(raw)
    kept = {r["book_id"]: r["rating"] for r in P.explicit_ratings(df).collect()}
    assert kept["b0"] == 4.0 and kept["b10"] == 6.0 and kept["b11"] == 3.0


def _example(spark):
    return spark.createDataFrame(
        [("ann", "x", 5.0), ("ann", "y", 1.0), ("ann", "x", 4.0), ("bob", "x", 2.0), ("bob", "y", 3.0),
         ("bob", "z", 4.0), ("cyd", "z", 2.0), ("dan", "w", 3.0)], "user_id string, book_id string, rating double")


def test_active_users_and_items_count_repeats(spark):
    df = _example(spark)
    assert {r["user_id"] for r in P.active_users(df, 3).collect()} == {"ann", "bob"}
    assert {r["book_id"] for r in P.active_items(df, 3).collect()} == {"x"}


def test_k_core_two_passes(spark):
    core = P.k_core(_example(spark), 2)
    assert core.rows == 5 and core.passes == 2 and core.converged


def test_k_core_is_idempotent_and_meets_k(spark, sf001):
    from shelfwise.sources import tables
    core = P.k_core(P.explicit_ratings(tables.interactions(spark, sf001)), 20)
    again = P.k_core(core.ratings, 20)
    assert again.rows == core.rows and again.passes == 1
    assert core.ratings.groupBy("user_id").count().agg(F.min("count")).first()[0] >= 20
    assert core.ratings.groupBy("book_id").count().agg(F.min("count")).first()[0] >= 20


def test_empty_core_gives_no_rows(spark):
    core = P.k_core(_example(spark).limit(0), 2)
    assert core.rows == 0 and core.passes == 0


def test_id_dictionary_sorts_as_text(spark):
    df = spark.createDataFrame([("u", b, 1.0) for b in ["2", "10", "1", "10"]], "user_id string, book_id string, rating double")
    d = {r["book_id"]: r["item_idx"] for r in P.id_dictionary(df, "book_id", "item_idx").collect()}
    assert d == {"1": 0, "10": 1, "2": 2}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_split_sizes_exact_at_any_partition_count(spark, partitions):
    grid = spark.createDataFrame([(f"u{u}", f"b{b}", 3.0) for u in range(3) for b in range(3)],
                                 "user_id string, book_id string, rating double").repartition(partitions)
    out = P.split_ratings(grid, 9, 0.1, 0.2, seed=42)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 1}


def test_split_is_repeatable_and_exact_with_repeats(spark):
    rows = [(f"u{i % 37}", f"b{i % 11}", float(1 + i % 5)) for i in range(2000)]
    rows += rows[:300]  # exact repeated rows
    df = spark.createDataFrame(rows, "user_id string, book_id string, rating double")
    n = len(rows)
    a = P.split_ratings(df.repartition(7), n, seed=7)
    b = P.split_ratings(df.repartition(2), n, seed=7)
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"test": int(n * 0.2), "validation": int(n * 0.1), "train": n - int(n * 0.2) - int(n * 0.1)}
    key = ["user_id", "book_id", "rating", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))


def test_statistics_of_full_grid(spark):
    grid = spark.createDataFrame([(f"u{u}", f"b{b}", 3.0) for u in range(3) for b in range(3)],
                                 "user_id string, book_id string, rating double")
    st = P.dataset_statistics(grid, grid).first()
    assert st["sparsity"] == 0.0 and st["sparsity_pct"] == "0.00%" and st["retention_pct"] == "100.00%"


def test_validate_dataset_order_of_checks():
    with pytest.raises(ValueError, match="users"):
        P.validate_dataset(10, 10, 10)
    with pytest.raises(ValueError, match="items"):
        P.validate_dataset(150, 10, 1500)
    P.validate_dataset(150, 100, 1500)


def test_prepared_dataset_is_reused_until_the_input_changes(spark, sf001):
    import shutil
    import tempfile
    from shelfwise.plans import preparation as PP
    folder = tempfile.mkdtemp(prefix="shelfwise-tables-")
    source = os.path.join(sf001, "interactions.parquet")
    target = os.path.join(folder, "interactions.parquet")
    shutil.copyfile(source, target)
    first = PP.prepare_from_tables(spark, folder)
    again = PP.prepare_from_tables(spark, folder)
    assert again.dataset_dir == first.dataset_dir
    # Rewrite the copied input, in place, with fewer rows: the earlier dataset must not be reused.
    table = pq.read_table(target)
    pq.write_table(table.filter(pc.greater(table["user_id"], "1")), target)
    changed = PP.prepare_from_tables(spark, folder)
    assert changed.dataset_dir != first.dataset_dir
    assert changed.dataset.ratings.count() != first.dataset.ratings.count()


def counted(inter, seen):
    """The interactions, with ``seen`` counting how often a row's rating is read."""

    def read(text):
        seen.add(1)
        return text

    return inter.withColumn("rating", F.udf(read, "string")("rating"))


def test_preparation_parses_every_rating_once(spark, sf001, tmp_path):
    from shelfwise.plans.preparation import prepare_dataset
    from shelfwise.sources import tables
    inter, seen = tables.interactions(spark, sf001), spark.sparkContext.accumulator(0)
    prepare_dataset(counted(inter, seen), str(tmp_path / "dataset"))
    assert seen.value == inter.count()


def test_backtest_parses_every_rating_once(spark, sf001, monkeypatch):
    from shelfwise.plans import modeling
    inter, seen = modeling.tables.interactions(spark, sf001), spark.sparkContext.accumulator(0)
    monkeypatch.setattr(modeling.tables, "interactions", lambda *_: counted(inter, seen))
    assert modeling.backtested_model(spark, sf001, ("2026-05-01",), epochs=1, n_factors=2).first()["n_train"] > 0
    assert seen.value == inter.count()


def test_an_empty_core_of_written_rows_can_be_read(spark):
    parsed = P.parsed_ratings(ratings(spark, [("u", "b", "0")]))
    core = P.k_core(P.usable_ratings(parsed), 2, written=True)
    P.discard(parsed)
    assert core.rows == 0 and core.ratings.collect() == []
