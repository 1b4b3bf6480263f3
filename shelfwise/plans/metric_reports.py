"""Metric-log reports as jobs of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import metric_log as M
from shelfwise.sources import tables


def _mx(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.metrics(spark, tables_dir), tables.experiments(spark, tables_dir)


def runs_with_metric_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.experiments_with_metrics(e, m)


def metric_rows_selected(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.filter_metrics(m, e, **filters)


def metric_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.split_timeline(tables.metrics(spark, tables_dir))


def metric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.metric_statistics(m, e)


def client_means_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.client_comparison(m, e)


def client_contribution_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.contribution_variance(m, e)


def per_round_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.round_summary(m, e)


def per_client_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.client_curves(m, e)


def epoch_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.history_table(m, e)


def live_progress_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.progress_table(m, e)


def best_epochs(spark: SparkSession, tables_dir: str, view: str = "history") -> DataFrame:
    if view not in ("history", "progress"):
        raise ValueError("view must be 'history' or 'progress'")
    m, e = _mx(spark, tables_dir)
    table = M.history_table(m, e) if view == "history" else M.progress_table(m, e)
    return M.best_epoch(table)


def epoch_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.epoch_history(m, e)


def final_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.final_metrics(m, e)


def federated_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.run_outcome(m, e)


def rmse_convergence(spark: SparkSession, tables_dir: str, name: str = "rmse") -> DataFrame:
    m, e = _mx(spark, tables_dir)
    return M.convergence_series(m, e, name)
