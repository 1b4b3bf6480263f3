"""Run-table reports as jobs of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import runs as R
from shelfwise.operators.reconcile import reconcile_store
from shelfwise.session import work_path
from shelfwise.sources import tables

# The search text used by the catalogue search job; matching ignores case.
DEFAULT_SEARCH = "Federated"


def experiments_selected(spark: SparkSession, tables_dir: str, id: str | None = None,
                         status: str | None = None, experiment_type: str | None = None) -> DataFrame:
    return R.filter_experiments(tables.experiments(spark, tables_dir), id, status, experiment_type)


def experiments_matching(spark: SparkSession, tables_dir: str, query: str = DEFAULT_SEARCH) -> DataFrame:
    return R.search_experiments(tables.experiments(spark, tables_dir), query)


def experiment_rule_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.audit_experiments(tables.experiments(spark, tables_dir))


def experiments_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_experiments(tables.experiments(spark, tables_dir))


def newest_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.recent_experiments(tables.experiments(spark, tables_dir))


def experiment_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_counts(tables.experiments(spark, tables_dir))


def completed_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.overview(tables.experiments(spark, tables_dir))


def experiment_type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.type_distribution(tables.experiments(spark, tables_dir))


def experiment_type_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.type_accuracy(tables.experiments(spark, tables_dir))


def experiment_type_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.type_duration(tables.experiments(spark, tables_dir))


def federated_run_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.federation_histograms(tables.experiments(spark, tables_dir))


def run_store_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.summary_report(tables.experiments(spark, tables_dir))


def top_runs(spark: SparkSession, tables_dir: str, field: str = "final_rmse", direction: str = "asc",
             limit: int = 10) -> DataFrame:
    return R.leaderboard(tables.experiments(spark, tables_dir), field, direction, limit)


def export_top_runs(spark: SparkSession, tables_dir: str, field: str = "final_rmse", direction: str = "asc",
                    limit: int = 10, output_dir: str | None = None, with_json: bool = True) -> DataFrame:
    """Write the leaderboard as one CSV file with a header (and the full rows as JSON); return the CSV rows."""
    out = output_dir or work_path(spark, "leaderboard")
    board = R.leaderboard(tables.experiments(spark, tables_dir), field, direction, limit)
    text = R.leaderboard_text(board)
    # At most 50 rows: one output file.
    (text.orderBy(F.col("rank").cast("int")).coalesce(1).write.mode("overwrite")
     .option("header", True).option("quoteAll", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(os.path.join(out, "csv")))
    if with_json:
        board.coalesce(1).write.mode("overwrite").json(os.path.join(out, "json"))
    return text


def _all_runs_in_creation_order(experiments: DataFrame, federated_only: bool = False) -> DataFrame:
    where = F.col("experiment_type") == F.lit("federated") if federated_only else None
    return R.creation_order(experiments, where)


def accuracy_against_first_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run, in creation order, compared on final RMSE and MAE with the oldest run."""
    exp = tables.experiments(spark, tables_dir)
    return R.compare_accuracy(exp, _all_runs_in_creation_order(exp))


def duration_against_first_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run, in creation order, compared on training time with the oldest run."""
    exp = tables.experiments(spark, tables_dir)
    return R.compare_duration(exp, _all_runs_in_creation_order(exp))


def scale_against_first_federated_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every federated run, in creation order, compared on clients and rounds with the oldest one."""
    exp = tables.experiments(spark, tables_dir)
    return R.compare_scale(exp, _all_runs_in_creation_order(exp, federated_only=True))


def store_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose table row, metric rows and events disagree or are incomplete, with the finding."""
    return reconcile_store(tables.experiments(spark, tables_dir), tables.metrics(spark, tables_dir),
                           tables.run_events(spark, tables_dir))
