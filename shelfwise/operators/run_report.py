"""One nested report document per federated run: best and final scores, model size and round histories.

Histories are built from the metric log: ``centralized_eval`` from the
'centralized_test' rows, ``client_eval`` from 'client_aggregated' rows and
``train`` from 'training' loss rows; each is a map round -> metric -> value
with the latest write of every cell.  Model size comes from the run's last
stored server model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.logorder import log_key
from shelfwise.operators.federation import model_summary
from shelfwise.operators.metric_log import run_outcome

SECTIONS = (("centralized_test", "centralized_eval"), ("client_aggregated", "client_eval"), ("training", "train"))


def run_reports(experiments: DataFrame, metrics: DataFrame, parameters: DataFrame) -> DataFrame:
    fed = experiments.where(F.col("experiment_type") == "federated").select(
        F.col("id").alias("experiment_id"), "name", "n_clients", "n_rounds")
    section = F.coalesce(*(F.when(F.col("context") == ctx, F.lit(sec)) for ctx, sec in SECTIONS))
    rows = metrics.where(F.col("round_number").isNotNull()).withColumn("section", section).where(
        F.col("section").isNotNull() & ((F.col("section") != "train") | (F.col("name") == "loss")))
    rows = rows.join(fed.select("experiment_id"), "experiment_id", "left_semi")
    cells = rows.groupBy("experiment_id", "section", "round_number", "name").agg(
        F.max_by("value", log_key()).alias("value"))
    per_round = cells.groupBy("experiment_id", "section", "round_number").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("metrics"))
    per_section = per_round.groupBy("experiment_id", "section").agg(
        F.map_from_entries(F.collect_list(
            F.struct(F.col("round_number").cast("string").alias("k"), F.col("metrics").alias("v")))).alias("rounds"))
    history = per_section.groupBy("experiment_id").agg(
        F.map_from_entries(F.collect_list(F.struct("section", "rounds"))).alias("history"))
    sizes = model_summary(parameters)
    last_model = sizes.groupBy("experiment_id").agg(F.max_by(F.struct(
        "round", "n_users", "n_items", "n_factors", "shared_params", "private_params", "total_params"),
        F.col("round")).alias("model"))
    outcome = run_outcome(metrics, experiments)
    return (fed.join(outcome, "experiment_id", "left").join(last_model, "experiment_id", "left")
            .join(history, "experiment_id", "left").select(
                "experiment_id", "name", "n_clients", "n_rounds",
                F.struct(F.col("final_rmse").alias("rmse"), F.col("final_mae").alias("mae")).alias("final"),
                F.struct(F.col("best_rmse").alias("rmse"), F.col("best_round").alias("round"),
                         F.col("best_mae").alias("mae")).alias("best"),
                "source", "improvement", "model", "history"))
