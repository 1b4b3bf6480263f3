"""Rating preparation: explicit ratings, the k-core, dense ids, an exact seeded split and statistics.

All steps are lazy DataFrame plans except the k-core loop, which needs one
count per pass to know when to stop and cuts its lineage at every pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ordering import global_rank, seeded_hash
from shelfwise.functions.ratings import parse_rating, parse_trimmed, reason_of, rejection_reason, trim_space
from shelfwise.session import cut, cut_counted, cut_observed, discard

DEFAULT_K = 20
MAX_PASSES = 20
VALIDATION_RATIO = 0.1
TEST_RATIO = 0.2
DEFAULT_SEED = 42
# Minimum size of a usable filtered rating set: users, items, rows (checked in that order).
MIN_USERS = 100
MIN_ITEMS = 100
MIN_ROWS = 1000


def finite_ratings(interactions: DataFrame) -> DataFrame:
    """Rows whose trimmed rating text is a finite decimal number, zeros and negatives included."""
    return (
        interactions.select("user_id", "book_id", parse_rating(F.col("rating")).alias("rating"))
        .where(F.col("rating").isNotNull())
    )


def explicit_ratings(interactions: DataFrame) -> DataFrame:
    """Rows rated above 0: (user_id, book_id, rating double); repeats kept, ids exact text."""
    return finite_ratings(interactions).where(F.col("rating") > F.lit(0.0))


def parsed_ratings(interactions: DataFrame, *others: str) -> DataFrame:
    """Every row as (user_id, book_id, rating, reason) and the other columns asked for, written once.

    Parsing text takes most of the time of a scan, so jobs that need the ratings
    several times read the parsed ones.  ``rating`` is NULL unless it is a finite
    number; ``reason`` says why a row can't be used.
    """
    columns = ["user_id", "book_id", *others]
    text = interactions.select(*columns, trim_space(F.col("rating")).alias("text"))
    parsed = text.select(*columns, "text", parse_trimmed(F.col("text")).alias("rating"))
    return cut(parsed.select(*columns, "rating", reason_of(F.col("text"), F.col("rating")).alias("reason")))


def usable_ratings(parsed: DataFrame) -> DataFrame:
    """``explicit_ratings`` of rows that ``parsed_ratings`` returned."""
    return parsed.where(F.col("reason").isNull()).select("user_id", "book_id", "rating")


def reject_ratings(interactions: DataFrame) -> DataFrame:
    """Every input row whose rating cannot be used, with the first reason that applies.

    Together with ``explicit_ratings`` it accounts for every input row.
    """
    return (
        interactions.select(
            "user_id", "book_id", F.col("rating").alias("raw_rating"),
            rejection_reason(F.col("rating")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def active_users(ratings: DataFrame, k: int) -> DataFrame:
    """Rows of users with at least ``k`` rows (repeats count)."""
    keep = ratings.groupBy("user_id").count().where(F.col("count") >= k).select("user_id")
    return ratings.join(keep, "user_id", "left_semi")


def active_items(ratings: DataFrame, k: int) -> DataFrame:
    """Rows of items with at least ``k`` rows (repeats count)."""
    keep = ratings.groupBy("book_id").count().where(F.col("count") >= k).select("book_id")
    return ratings.join(keep, "book_id", "left_semi")


@dataclass
class CoreResult:
    ratings: DataFrame
    passes: int
    converged: bool
    input_rows: int
    rows: int


def _peel(rows: DataFrame, own: DataFrame, own_id: str, k: int, other: DataFrame, other_id: str) -> tuple[DataFrame, DataFrame, int]:
    """Drop the ids of ``own`` with fewer than ``k`` rows and take their rows off the counts of ``other``.

    Both hold the remaining ids with their row counts ``n``.  Only the rows of
    dropped ids are moved.  Returns both tables and the number of dropped rows.
    """
    # Rows that were gone before have no partner in ``other``.
    lost = (rows.join(own.where(F.col("n") < k).select(own_id), own_id, "left_semi")
            .groupBy(other_id).agg(F.count(F.lit(1)).alias("lost")))
    left = other.join(lost, other_id, "left").withColumn("lost", F.coalesce("lost", F.lit(0)))
    left, seen = cut_observed(left.select(other_id, (F.col("n") - F.col("lost")).alias("n"), "lost"), lost=F.sum("lost"))
    return own.where(F.col("n") >= k), left.where("n > 0").select(other_id, "n"), int(seen["lost"] or 0)


def k_core(ratings: DataFrame, k_users: int = DEFAULT_K, k_items: int | None = None,
           max_passes: int = MAX_PASSES, written: bool = False) -> CoreResult:
    """Repeat (users with >= k rows, then items with >= k rows) until a pass drops nothing.

    The confirming pass is counted; ``converged`` is False only when the last
    allowed pass still dropped rows.  The first pass, which drops most rows,
    filters and writes what is left.  Later ones keep the row counts of users and
    items and subtract the rows of those that fell below k, so they move only
    what changed; the rows themselves are filtered once at the end.
    ``written`` says that ``ratings`` are read from a written table, so that
    they need no copy; a copy is removed after the first pass.
    """
    k_items = k_users if k_items is None else k_items
    given = ratings.select("user_id", "book_id", "rating")
    given, start = (given, given.count()) if written else cut_counted(given)
    if start == 0:
        return CoreResult(cut(given) if written else given, 0, True, 0, 0)
    rows, left = cut_counted(active_items(active_users(given, k_users), k_items))
    discard(given)
    passes, dropped = 1, start - left
    if dropped and passes < max_passes:
        users, items = (rows.groupBy(c).agg(F.count(F.lit(1)).alias("n")) for c in ("user_id", "book_id"))
        users = cut(users)
        while dropped and passes < max_passes:
            passes += 1
            users, items, of_users = _peel(rows, users, "user_id", k_users, items, "book_id")
            items, users, of_items = _peel(rows, items, "book_id", k_items, users, "user_id")
            dropped = of_users + of_items
        first = rows
        rows, left = cut_counted(first.join(users.select("user_id"), "user_id", "left_semi").join(items.select("book_id"), "book_id", "left_semi"))
        discard(first)
    return CoreResult(rows, passes, not dropped, start, left)


def k_core_rows(ratings: DataFrame, k_users: int = DEFAULT_K, k_items: int | None = None,
                max_passes: int = MAX_PASSES) -> DataFrame:
    """The k-core rows with the pass count and convergence flag on every row."""
    core = k_core(ratings, k_users, k_items, max_passes)
    return core.ratings.select(
        "user_id", "book_id", "rating",
        F.lit(core.passes).cast("int").alias("passes"),
        F.lit(core.converged).alias("converged"))


def id_dictionary(ratings: DataFrame, id_col: str, idx_col: str) -> DataFrame:
    """Distinct ids numbered from 0 in ascending code-point order of the text ('10' before '2')."""
    ids = ratings.select(id_col).distinct()
    return global_rank(ids, [F.col(id_col).asc()], idx_col).select(id_col, F.col(idx_col).cast("long"))


def extended_dictionary(ratings: DataFrame, known: DataFrame, id_col: str, idx_col: str) -> DataFrame:
    """The known ids with their numbers, then the other ids of ``ratings`` numbered on from there."""
    fresh = id_dictionary(ratings.select(id_col).distinct().join(known, id_col, "left_anti"), id_col, idx_col)
    return known.select(id_col, idx_col).unionByName(fresh.withColumn(idx_col, F.col(idx_col) + F.lit(known.count())))


def encode_ratings(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Replace ids by dense indices; an id missing from a dictionary gives NULL."""
    return (
        ratings.join(users, "user_id", "left")
        .join(items, "book_id", "left")
    )


def split_sizes(n: int, val_ratio: float = VALIDATION_RATIO, test_ratio: float = TEST_RATIO) -> tuple[int, int, int]:
    """(train, validation, test) row counts: floor(n*test) test, floor(n*val) validation, the rest train."""
    n_test = int(n * float(test_ratio))
    n_val = int(n * float(val_ratio))
    return n - n_test - n_val, n_val, n_test


_BUCKET_DIGITS = 4  # 65,536 hash buckets for the split histogram


def split_ratings(ratings: DataFrame, n_rows: int, val_ratio: float = VALIDATION_RATIO,
                  test_ratio: float = TEST_RATIO, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: a seeded shuffle whose first floor(n*test) rows are 'test', next floor(n*val) 'validation'.

    The shuffle order is (md5(seed, user_id, book_id), rating).  Instead of
    ranking every row, rows are counted per hash bucket (a tiny partial
    aggregate); whole buckets below a cut point are assigned directly and only
    the rows of the (at most two) buckets holding a cut point are ranked.
    """
    _, n_val, n_test = split_sizes(n_rows, val_ratio, test_ratio)
    cut_test, cut_val = n_test, n_test + n_val
    h = seeded_hash(seed, "split", "user_id", "book_id")
    keyed = ratings.withColumn("__h", h).withColumn(
        "__bucket", F.conv(F.substring("__h", 1, _BUCKET_DIGITS), 16, 10).cast("int"))
    counts = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # At most 65,536 rows: a bounded table, ranked in one small task.
    cum = counts.withColumn("__end", F.sum("__n").over(Window.orderBy("__bucket"))).withColumn(
        "__start", F.col("__end") - F.col("__n"))
    boundary = cum.where(
        ((F.col("__start") < F.lit(cut_test)) & (F.col("__end") > F.lit(cut_test)))
        | ((F.col("__start") < F.lit(cut_val)) & (F.col("__end") > F.lit(cut_val)))
    ).select("__bucket", "__start", "__n").collect()
    starts = {int(r["__bucket"]): int(r["__start"]) for r in boundary}
    # Edge rows are ranked together in hash order, so bucket b's rows come after those of earlier edge
    # buckets: position = rank among edge rows - (edge rows before b) + start of b.
    shift, before = {}, 0
    for r in sorted(boundary, key=lambda x: int(x["__bucket"])):
        shift[int(r["__bucket"])] = int(r["__start"]) - before
        before += int(r["__n"])

    def by_rank(rank_col):
        return (F.when(rank_col < F.lit(cut_test), F.lit("test"))
                .when(rank_col < F.lit(cut_val), F.lit("validation"))
                .otherwise(F.lit("train")))

    with_start = keyed.join(F.broadcast(cum.select("__bucket", "__start", "__end")), "__bucket")
    plain = with_start.where(~F.col("__bucket").isin(list(starts))) if starts else with_start
    plain = plain.withColumn("split", by_rank(F.col("__start"))).drop("__start", "__end")
    if not starts:
        return plain.drop("__h", "__bucket")
    edge = with_start.where(F.col("__bucket").isin(list(starts)))
    edge = global_rank(edge, [F.col("__h").asc(), F.col("rating").asc()], "__r")
    offset = F.lit(None).cast("long")
    for bucket, value in shift.items():
        offset = F.when(F.col("__bucket") == F.lit(bucket), F.lit(value)).otherwise(offset)
    edge = edge.withColumn("split", by_rank(offset + F.col("__r"))).drop("__start", "__end", "__r")
    return plain.unionByName(edge).drop("__h", "__bucket")


def dataset_statistics(before: DataFrame, core: DataFrame) -> DataFrame:
    """One row of sizes before and after filtering, sparsity, mean, sample deviation, range and percents.

    ``before`` holds the finite ratings (zeros and negatives included);
    ``core`` the filtered rows.  An empty core gives NULL for every value after
    sparsity and for the percentages.
    """
    b = before.agg(
        F.count(F.lit(1)).alias("original_ratings"),
        F.count_distinct("user_id").alias("original_users"),
        F.count_distinct("book_id").alias("original_items"))
    a = core.agg(
        F.count(F.lit(1)).alias("filtered_ratings"),
        F.count_distinct("user_id").alias("filtered_users"),
        F.count_distinct("book_id").alias("filtered_items"),
        F.avg("rating").alias("_mean"), F.stddev_samp("rating").alias("_std"),
        F.min("rating").alias("_min"), F.max("rating").alias("_max"))
    sparsity = F.lit(1.0) - F.try_divide(
        F.col("filtered_ratings").cast("double"),
        (F.col("filtered_users") * F.col("filtered_items")).cast("double"))
    dec = lambda c, d: F.round(c.cast("decimal(38,18)"), d).cast("double")  # half away from zero
    from shelfwise.functions.text import percent_text
    out = b.crossJoin(a).withColumn("sparsity", dec(sparsity, 6))
    return out.select(
        "original_ratings", "original_users", "original_items",
        "filtered_ratings", "filtered_users", "filtered_items",
        "sparsity",
        dec(F.col("_mean"), 4).alias("rating_mean"),
        dec(F.col("_std"), 4).alias("rating_std"),
        F.col("_min").cast("int").alias("rating_min"),
        F.col("_max").cast("int").alias("rating_max"),
        percent_text(F.col("sparsity") * 100, 2).alias("sparsity_pct"),
        percent_text((F.lit(1.0) - F.col("sparsity")) * 100, 4).alias("density_pct"),
        percent_text(F.when(F.col("filtered_ratings") > 0, F.try_divide(
            F.col("filtered_ratings") * F.lit(100.0), F.col("original_ratings"))), 2).alias("retention_pct"),
    )


def retention(statistics: DataFrame) -> DataFrame:
    """Three rows (ratings, users, items): before, after and the unrounded kept percentage."""
    stacked = statistics.select(F.explode(F.array(
        F.struct(F.lit("ratings").alias("measure"), F.col("original_ratings").alias("before"),
                 F.col("filtered_ratings").alias("after")),
        F.struct(F.lit("users").alias("measure"), F.col("original_users").alias("before"),
                 F.col("filtered_users").alias("after")),
        F.struct(F.lit("items").alias("measure"), F.col("original_items").alias("before"),
                 F.col("filtered_items").alias("after")),
    )).alias("m")).select("m.*")
    return stacked.withColumn(
        "kept_pct", F.when(F.col("before") > 0, F.col("after") * F.lit(100.0) / F.col("before")))


def validate_dataset(n_users: int, n_items: int, n_rows: int,
                     min_users: int = MIN_USERS, min_items: int = MIN_ITEMS, min_rows: int = MIN_ROWS) -> None:
    """Raise ValueError when the filtered set is too small: users, then items, then rows."""
    if n_users < min_users:
        raise ValueError(f"too few users after filtering: {n_users} < {min_users}")
    if n_items < min_items:
        raise ValueError(f"too few items after filtering: {n_items} < {min_items}")
    if n_rows < min_rows:
        raise ValueError(f"too few ratings after filtering: {n_rows} < {min_rows}")


SPLITS = ("train", "validation", "test")


def split_profile(prepared: DataFrame) -> DataFrame:
    """Per split (all three, also when empty): rows, mean, sample deviation, users present, index dimensions."""
    spark = prepared.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    stats = prepared.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("rating").alias("rating_mean"),
        F.stddev_samp("rating").alias("rating_std"),
        F.count_distinct("user_idx").alias("distinct_users"),
        (F.max("user_idx") + 1).alias("n_users"),
        (F.max("item_idx") + 1).alias("n_items"))
    return names.join(F.broadcast(stats), "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "rating_mean", "rating_std",
        F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users"),
        F.col("n_users").cast("long"), F.col("n_items").cast("long"))


def rating_histogram(explicit: DataFrame, core: DataFrame) -> DataFrame:
    """Per rating value: explicit ratings before and after the k-core and the value's share of each side.

    Every value left after filtering was there before, so the before side
    lists all values; a value the k-core removed entirely has 0 after.  Shares
    are NULL when their side is empty.
    """
    before = explicit.groupBy("rating").agg(F.count(F.lit(1)).alias("before_count"))
    after = core.groupBy("rating").agg(F.count(F.lit(1)).alias("after_count"))
    totals = explicit.agg(F.count(F.lit(1)).alias("__before_total")).crossJoin(
        core.agg(F.count(F.lit(1)).alias("__after_total")))
    # totals is one row
    joined = before.join(after, "rating", "left").crossJoin(F.broadcast(totals))
    after_count = F.coalesce(F.col("after_count"), F.lit(0)).cast("long")
    return joined.select(
        F.col("rating").cast("double"),
        F.col("before_count").cast("long"),
        after_count.alias("after_count"),
        F.try_divide(F.col("before_count").cast("double"), F.col("__before_total")).alias("before_share"),
        F.when(F.col("__after_total") > 0,
               F.try_divide(after_count.cast("double"), F.col("__after_total"))).alias("after_share"))


def item_popularity_profile(core: DataFrame) -> DataFrame:
    """Per item of the k-core: rating count, mean rating, share of all its ratings and popularity rank.

    Rank 1 is the most rated item; equal counts are ordered by book id as
    text.  The rank is a scalable global rank, so the ordering never runs in
    a single task.
    """
    per_item = core.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("rating_mean"))
    total = core.agg(F.count(F.lit(1)).alias("__total"))
    # total is one row
    shared = per_item.crossJoin(F.broadcast(total)).withColumn(
        "share", F.col("ratings").cast("double") / F.col("__total"))
    ranked = global_rank(shared, [F.col("ratings").desc(), F.col("book_id").asc()], "__pos")
    return ranked.select(
        "book_id", F.col("ratings").cast("long"), "rating_mean", "share",
        (F.col("__pos") + 1).cast("long").alias("popularity_rank"))
