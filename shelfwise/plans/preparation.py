"""Preparation jobs: from raw shelf interactions to a written, indexed and split rating set."""

from __future__ import annotations

import hashlib
import json
import os
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import prepare as P
from shelfwise.operators.drift import dataset_drift, snapshot
from shelfwise.operators.similar import similar_books
from shelfwise.session import checkpoint_root, cut, cut_counted, discard, path_exists, work_path
from shelfwise.sources import dataset as D
from shelfwise.sources import tables
from shelfwise.sources.raw import read_interactions


@dataclass
class Prepared:
    dataset_dir: str
    dataset: D.Dataset


def _core_facts(parsed: DataFrame, core: P.CoreResult, config: dict, smallest: bool) -> dict:
    """The metadata of a dataset made from a core; a core below the minimum sizes is a ValueError if ``smallest``."""
    rejected = {r["reason"]: int(r["n"]) for r in parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    stats_row = P.dataset_statistics(parsed.where("rating is not null"), core.ratings).first().asDict()
    if smallest:
        P.validate_dataset(stats_row["filtered_users"] or 0, stats_row["filtered_items"] or 0, core.rows)
    return {
        "config": config,
        "passes": core.passes,
        "converged": core.converged,
        "rejected": {"missing": rejected.get("missing", 0), "unparseable": rejected.get("unparseable", 0),
                     "not_positive": rejected.get("not_positive", 0)},
        "statistics": stats_row,
        "files": [D.RATINGS, D.USERS, D.ITEMS, D.METADATA],
    }


def prepare_dataset(interactions: DataFrame, output_dir: str, k: int = P.DEFAULT_K,
                    val_ratio: float = P.VALIDATION_RATIO, test_ratio: float = P.TEST_RATIO,
                    seed: int = P.DEFAULT_SEED, max_passes: int = P.MAX_PASSES, smallest: bool = True) -> Prepared:
    """Explicit ratings -> k-core -> dense ids -> exact seeded split -> statistics -> written dataset.

    Raises ValueError, before anything is written, when the filtered set has
    fewer than 100 users, 100 items or 1,000 rows, unless ``smallest`` is False.
    """
    parsed = P.parsed_ratings(interactions)
    core = P.k_core(P.usable_ratings(parsed), k, k, max_passes, written=True)
    metadata = _core_facts(parsed, core, _config(k, val_ratio, test_ratio, seed, max_passes), smallest)
    discard(parsed)
    users = P.id_dictionary(core.ratings, "user_id", "user_idx")
    items = P.id_dictionary(core.ratings, "book_id", "item_idx")
    encoded = P.encode_ratings(core.ratings, users, items)
    rows = P.split_ratings(encoded, core.rows, val_ratio, test_ratio, seed)
    metadata["split_sizes"] = dict(zip(P.SPLITS, P.split_sizes(core.rows, val_ratio, test_ratio)))
    D.write_dataset(output_dir, rows, users, items, metadata)
    discard(core.ratings)
    return Prepared(output_dir, D.open_dataset(interactions.sparkSession, output_dir))


def _config(k: int, val_ratio: float, test_ratio: float, seed: int, max_passes: int) -> dict:
    return {"min_user_ratings": k, "min_item_ratings": k, "validation_ratio": val_ratio,
            "test_ratio": test_ratio, "seed": seed, "max_passes": max_passes}


def refresh_dataset(interactions: DataFrame, earlier: D.Dataset, output_dir: str) -> DataFrame:
    """Write a dataset of all interactions that keeps the numbers and splits of an earlier one.

    ``interactions`` holds the rows of the earlier dataset and newer ones.  Known
    users and books keep their index and known rows their split, so models trained
    on the earlier dataset fit the new one; new ids are numbered on, and the new rows
    are split among themselves.  Settings are those of the earlier dataset.
    Returns the written rows with ``is_new``.
    """
    config = earlier.metadata["config"]
    ratios, seed = (config["validation_ratio"], config["test_ratio"]), config["seed"]
    parsed = P.parsed_ratings(interactions)
    core = P.k_core(P.usable_ratings(parsed), config["min_user_ratings"], config["min_item_ratings"], config["max_passes"], written=True)
    metadata = _core_facts(parsed, core, config, True)
    discard(parsed)
    users = cut(P.extended_dictionary(core.ratings, earlier.users, "user_id", "user_idx"))
    items = cut(P.extended_dictionary(core.ratings, earlier.items, "book_id", "item_idx"))
    # More ratings never push a row out of the core, so every known row is still there; repeated rows count one by one.
    known, own = earlier.ratings, ["user_id", "book_id", "rating"]
    fresh, n = cut_counted(core.ratings.select(own).exceptAll(known.select(own)))
    before = earlier.metadata["split_sizes"]
    metadata["split_sizes"] = {name: size + before[name] for name, size in zip(P.SPLITS, P.split_sizes(n, *ratios))}
    split = P.split_ratings(P.encode_ratings(fresh, users, items), n, *ratios, seed)
    columns = ["user_id", "book_id", "user_idx", "item_idx", "rating", "split"]
    rows = cut(known.select(*columns, F.lit(False).alias("is_new")).unionByName(split.select(*columns, F.lit(True).alias("is_new"))))
    D.write_dataset(output_dir, rows, users, items, metadata)
    D.open_dataset(interactions.sparkSession, output_dir)  # checks the written parts
    return rows


def prepared_rows(prepared: Prepared) -> DataFrame:
    return prepared.dataset.ratings.select(
        "user_id", "book_id", F.col("user_idx").cast("long"), F.col("item_idx").cast("long"),
        F.col("rating").cast("double"), "split")


def input_fingerprint(df: DataFrame) -> str | None:
    """A digest of the files a frame reads: their names, sizes and modification times.

    One directory listing per folder (not one call per file), so a table of
    many files is fingerprinted with a few metadata calls.  None when the
    frame reads no files, so nothing can be said about its content.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders: dict[str, set[str]] = {}
    for f in df.inputFiles():
        folder, _, name = f.rstrip("/").rpartition("/")
        folders.setdefault(folder, set()).add(name)
    if not folders:
        return None
    digest = hashlib.sha256()
    for folder in sorted(folders):
        path = jvm.org.apache.hadoop.fs.Path(folder)
        for status in sorted(path.getFileSystem(conf).listStatus(path), key=lambda st: st.getPath().getName()):
            name = status.getPath().getName()
            if name in folders[folder]:
                digest.update(f"{folder}/{name}:{status.getLen()}:{status.getModificationTime()};".encode())
    return digest.hexdigest()


def prepare_from_tables(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K,
                        seed: int = P.DEFAULT_SEED, output_dir: str | None = None,
                        reuse: bool = True) -> Prepared:
    """Prepare the interactions table of a tables folder, or reopen the dataset already prepared from it.

    With ``reuse`` and no ``output_dir``, the dataset lives in a folder of the
    shared checkpoint folder named by the input files' fingerprint and the
    settings; a complete one (its metadata is written last) is opened instead
    of being prepared again.  An incomplete one is left alone and a fresh
    folder is used.
    """
    inter = tables.interactions(spark, tables_dir)
    fingerprint = input_fingerprint(inter) if output_dir is None and reuse else None
    if fingerprint is not None:
        key = hashlib.sha256(json.dumps(
            [fingerprint, k, seed, P.VALIDATION_RATIO, P.TEST_RATIO, P.MAX_PASSES]).encode())
        shared = os.path.join(checkpoint_root(spark), "shelfwise-datasets", f"dataset-{key.hexdigest()[:24]}")
        if path_exists(spark, os.path.join(shared, D.METADATA)):
            return Prepared(shared, D.open_dataset(spark, shared))
        output_dir = work_path(spark, "dataset") if path_exists(spark, shared) else shared
    out = output_dir or work_path(spark, "dataset")
    return prepare_dataset(inter, out, k=k, seed=seed)


# ---- jobs of (spark, tables folder) -------------------------------------------------------------

def core_ratings(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K) -> DataFrame:
    """The k-core of the explicit ratings with its pass count and convergence flag."""
    return P.k_core_rows(P.explicit_ratings(tables.interactions(spark, tables_dir)), k)


def core_statistics(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K) -> DataFrame:
    """Sizes, sparsity, mean and spread before and after the k-core."""
    parsed = P.parsed_ratings(tables.interactions(spark, tables_dir))
    return P.dataset_statistics(parsed.where("rating is not null"), P.k_core(P.usable_ratings(parsed), k, written=True).ratings)


def core_retention(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K) -> DataFrame:
    """Share of ratings, users and items kept by the k-core."""
    return P.retention(core_statistics(spark, tables_dir, k))


def rejected_ratings(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows whose rating cannot be used, written to a quarantine folder; returns the written rows."""
    out = quarantine_dir or work_path(spark, "quarantine")
    P.reject_ratings(tables.interactions(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rejection_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def prepared_dataset(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K, seed: int = P.DEFAULT_SEED) -> DataFrame:
    """Prepare and write a new dataset from the interactions table; returns its rows as written."""
    return prepared_rows(prepare_from_tables(spark, tables_dir, k, seed, reuse=False))


def prepared_split_profile(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K,
                           seed: int = P.DEFAULT_SEED) -> DataFrame:
    """Per split of the dataset prepared from the tables: size, mean, spread, users and dimensions."""
    return P.split_profile(prepared_rows(prepare_from_tables(spark, tables_dir, k, seed)))


def loaded_dataset_summary(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K,
                           seed: int = P.DEFAULT_SEED) -> DataFrame:
    """Open the dataset prepared from the tables (preparing it first if there is none) and report its summary row.

    The dataset is opened again from disk with all checks: every part present
    and split sizes as the metadata states.
    """
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    return D.dataset_summary(D.open_dataset(spark, prepared.dataset_dir))


def core_rating_histogram(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K) -> DataFrame:
    """How the k-core shifts the rating distribution: explicit ratings per value before and after."""
    explicit = P.explicit_ratings(tables.interactions(spark, tables_dir))
    return P.rating_histogram(explicit, P.k_core(explicit, k).ratings)


def core_item_popularity(spark: SparkSession, tables_dir: str, k: int = P.DEFAULT_K) -> DataFrame:
    """The items that dominate training: per k-core item, its rating count, mean, share and rank."""
    return P.item_popularity_profile(P.k_core(P.explicit_ratings(tables.interactions(spark, tables_dir)), k).ratings)


def core_drift(spark: SparkSession, tables_dir: str, earlier: str | None = "2026-01-01", later: str | None = None,
               k: int = P.DEFAULT_K) -> DataFrame:
    """What entered or left the k-core between two snapshots, each given by its end time (None: every row)."""
    inter = tables.interactions(spark, tables_dir)
    cores = [P.k_core(P.explicit_ratings(snapshot(inter, before)), k, max_passes=sys.maxsize).ratings
             for before in (earlier, later)]
    return dataset_drift(*cores)


def refreshed_dataset(spark: SparkSession, tables_dir: str, before: str = "2026-04-01", k: int = P.DEFAULT_K,
                      seed: int = P.DEFAULT_SEED, output_dir: str | None = None) -> DataFrame:
    """Prepare a dataset from the interactions before a date, then bring it up to date with the later ones."""
    inter = tables.interactions(spark, tables_dir)
    earlier = prepare_dataset(snapshot(inter, before), work_path(spark, "dataset"), k, seed=seed, smallest=False)
    return refresh_dataset(inter, earlier.dataset, output_dir or work_path(spark, "dataset")).select(
        "user_id", "book_id", "user_idx", "item_idx", "rating", "split", "is_new")


def books_rated_alike(spark: SparkSession, tables_dir: str, n: int = 10, k: int = P.DEFAULT_K) -> DataFrame:
    """Per book of the training set, the ``n`` books that the same readers rate most alike."""
    return similar_books(P.k_core(P.explicit_ratings(tables.interactions(spark, tables_dir)), k).ratings, n)


def prepare_from_files(spark: SparkSession, path: str, output_dir: str | None = None, k: int = P.DEFAULT_K,
                       seed: int = P.DEFAULT_SEED) -> DataFrame:
    """Prepare and write a dataset from JSON Lines exports of shelf interactions; returns its rows as written.

    A missing file, a malformed line, a field that no line has and too small a
    core are errors before anything is written.
    """
    return prepared_rows(prepare_dataset(read_interactions(spark, path), output_dir or work_path(spark, "dataset"), k, seed=seed))
