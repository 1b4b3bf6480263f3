"""Cross-checks between the run table, the metric log and the run events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.runs import decode_experiments
from shelfwise.operators.store import COMMANDS, apply_transitions


def reconcile_store(experiments: DataFrame, metrics: DataFrame, run_events: DataFrame) -> DataFrame:
    """(experiment_id, finding, n) for each way in which a run's records disagree or are incomplete.

    * unknown_run: the log or the events name a run that the table lacks; n rows do.
    * wrong_status: replaying the run's commands from 'pending' ends in another status.
    * wrong_score: a completed run's RMSE is not the one its completing command gave.
    * no_metrics: a completed run without metric rows.
    * missing_rounds: a completed run with metric rows lacks n of its rounds or epochs.
    """
    events = run_events.dropDuplicates(["event_id"])
    mentions = metrics.select("experiment_id").unionByName(events.select("experiment_id"))
    known = experiments.select(F.col("id").alias("experiment_id"))
    unknown = (mentions.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n"))
               .join(known, "experiment_id", "left_anti").select("experiment_id", F.lit("unknown_run").alias("finding"), "n"))

    blank = experiments.withColumn("status", F.lit("pending")).withColumn("final_rmse", F.lit(None).cast("double"))
    replayed = apply_transitions(blank, run_events)[0].select(
        "id", F.col("status").alias("replayed"), F.col("final_rmse").alias("commanded_rmse"))
    commanded = events.where(F.col("kind").isin(*COMMANDS)).select(F.col("experiment_id").alias("id")).distinct()
    epochs = decode_experiments(experiments).select("id", "n_epochs")
    federated = F.col("experiment_type") == F.lit("federated")
    runs = experiments.select("id", "experiment_type", "status", "final_rmse", "n_rounds").join(epochs, "id").select(
        "id", "status", "final_rmse", F.when(federated, 1).otherwise(0).alias("first"),
        F.when(federated, F.col("n_rounds")).otherwise(F.col("n_epochs")).alias("total"))
    number = F.col("round_number") - F.col("first")
    logged = metrics.join(runs.select(F.col("id").alias("experiment_id"), "first", "total"), "experiment_id").groupBy(
        F.col("experiment_id").alias("id")).agg(
        F.count_distinct(F.when((number >= 0) & (number < F.col("total")), number)).alias("present"))
    checked = runs.join(replayed.join(commanded, "id", "left_semi"), "id", "left").join(logged, "id", "left")
    completed = F.col("status") == F.lit("completed")
    missing = F.greatest(F.col("total"), F.lit(0)).cast("long") - F.col("present")

    def finding(name: str, found, n=F.lit(1)):
        return F.when(found, F.struct(F.lit(name).alias("finding"), n.cast("long").alias("n")))

    findings = F.array_compact(F.array(
        finding("wrong_status", F.col("replayed") != F.col("status")),
        finding("wrong_score", completed & (F.col("replayed") == F.lit("completed"))
                & ~F.col("final_rmse").eqNullSafe(F.col("commanded_rmse"))),
        finding("no_metrics", completed & F.col("present").isNull()),
        finding("missing_rounds", completed & F.col("total").isNotNull() & (missing > 0), missing)))
    return checked.select(F.col("id").alias("experiment_id"), F.explode(findings).alias("f")).select(
        "experiment_id", "f.finding", "f.n").unionByName(unknown)
