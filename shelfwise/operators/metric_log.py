"""Analytics over the append-only metric log.

"Last write wins" cells are ``max_by`` aggregates keyed by log order (round
ascending with NULL last, then record time, then id), so they combine
partially on the map side and a very busy run is spread over many tasks.
Positions inside a run come from a global range rank, never from a window
that would hold a whole run in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.logorder import log_key, log_order
from shelfwise.functions.ordering import global_rank, rank_within

METRIC_COLUMNS = ["id", "experiment_id", "name", "value", "context", "round_number", "client_id", "recorded_at"]


def of_existing_runs(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Metric rows whose run exists (exact id); orphans are left out."""
    return metrics.join(experiments.select(F.col("id").alias("experiment_id")), "experiment_id", "left_semi")


def _when_key(cond: Column) -> Column:
    return F.when(cond, log_key())


def experiments_with_metrics(experiments: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every run with the ascending ids and the count of its metric rows (0 and [] when none)."""
    per_run = metrics.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("metric_count"), F.sort_array(F.collect_list("id")).alias("metric_ids"))
    return experiments.join(per_run, experiments["id"] == per_run["experiment_id"], "left").select(
        "id", "name", "status",
        F.coalesce("metric_count", F.lit(0)).cast("long").alias("metric_count"),
        F.coalesce("metric_ids", F.array().cast("array<bigint>")).alias("metric_ids"))


def filter_metrics(metrics: DataFrame, experiments: DataFrame, experiment_id: str | None = None,
                   name: str | None = None, client_id: str | None = None, round_number: int | None = None,
                   context: str | None = None, id: int | None = None) -> DataFrame:
    """Rows equal to every given parameter (empty text counts as not given), numbered by run then log order."""
    out = metrics
    if experiment_id:
        out = out.where(F.col("experiment_id") == F.lit(experiment_id)).join(
            experiments.select(F.col("id").alias("experiment_id")), "experiment_id", "left_semi")
    for col, value in (("name", name), ("client_id", client_id), ("context", context)):
        if value:
            out = out.where(F.col(col) == F.lit(value))
    if round_number is not None:
        out = out.where(F.col("round_number") == F.lit(round_number))
    if id is not None:
        out = out.where(F.col("id") == F.lit(id))
    ranked = global_rank(out, [F.col("experiment_id").asc(), *log_order()], "__r")
    return ranked.select(*METRIC_COLUMNS, (F.col("__r") + 1).cast("long").alias("position"))


def _client_scope(cond_ctx: str = "context") -> Column:
    return (F.col(cond_ctx) == F.lit("client")) & F.col("client_id").isNotNull()


def split_timeline(metrics: DataFrame) -> DataFrame:
    """Scope ('client' or 'timeline') of every row, and each run's ascending client ids."""
    clients = metrics.where(_client_scope()).groupBy("experiment_id").agg(
        F.sort_array(F.collect_set("client_id")).alias("clients"))
    return metrics.join(clients, "experiment_id", "left").select(
        "id", "experiment_id",
        F.when(_client_scope(), F.lit("client")).otherwise(F.lit("timeline")).alias("scope"),
        F.coalesce("clients", F.array().cast("array<string>")).alias("clients"))


def metric_statistics(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    return of_existing_runs(metrics, experiments).groupBy("experiment_id", "name").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("count"))


def client_comparison(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per run, metric and client: mean, best, latest value, update count and rank by mean."""
    per_client = of_existing_runs(metrics, experiments).where(F.col("client_id").isNotNull()).groupBy(
        "experiment_id", "name", "client_id").agg(
        F.avg("value").alias("mean_value"), F.min("value").alias("best_value"),
        F.max_by("value", log_key()).alias("latest_value"), F.count(F.lit(1)).alias("updates"))
    ranked = rank_within(per_client, ["experiment_id", "name"], [F.col("mean_value").asc(), F.col("client_id").asc()],
                         "mean_rank")
    return ranked.select("experiment_id", "name", "client_id", "mean_value", "best_value", "latest_value",
                         "updates", F.col("mean_rank").cast("int"))


def contribution_variance(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per run: distinct clients among its client rows and the population variance of their row counts."""
    per_client = metrics.where(_client_scope()).groupBy("experiment_id", "client_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_run = per_client.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("clients"), F.var_pop("n").alias("v"))
    return experiments.select(F.col("id").alias("experiment_id")).join(per_run, "experiment_id", "left").select(
        "experiment_id", F.coalesce("clients", F.lit(0)).cast("long").alias("clients"),
        F.when(F.col("clients") >= 2, F.col("v")).alias("variance"))


def round_summary(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    return of_existing_runs(metrics, experiments).groupBy(
        "experiment_id", "name", F.coalesce("round_number", F.lit(0)).cast("int").alias("round")).agg(
        F.avg("value").alias("mean_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count_distinct("client_id").alias("clients"))


def client_curves(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    return of_existing_runs(metrics, experiments).where(F.col("round_number").isNotNull()).groupBy(
        "experiment_id", "name", "round_number",
        F.coalesce("client_id", F.lit("aggregate")).alias("series")).agg(
        F.max_by("value", log_key()).alias("value"))


def _last(name: str, cond: Column) -> Column:
    c = (F.col("name") == F.lit(name)) & cond
    return F.max_by(F.when(c, F.col("value")), _when_key(c))


def _first(name: str, cond: Column) -> Column:
    c = (F.col("name") == F.lit(name)) & cond
    return F.min_by(F.when(c, F.col("value")), _when_key(c))


def history_table(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per run and epoch: last training loss and last validation (or test, or NULL-context) RMSE and MAE."""
    ctx = F.col("context")
    loss_ok = ctx == F.lit("training")
    err_ok = ctx.isin("validation", "centralized_test") | ctx.isNull()
    rows = of_existing_runs(metrics, experiments).where(
        ((F.col("name") == "loss") & loss_ok) | (F.col("name").isin("rmse", "mae") & err_ok))
    return rows.groupBy("experiment_id", F.coalesce("round_number", F.lit(0)).cast("int").alias("epoch")).agg(
        _last("loss", loss_ok).alias("loss"), _last("rmse", err_ok).alias("rmse"), _last("mae", err_ok).alias("mae"))


def progress_table(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """As the live progress view: last training loss else first test loss; errors from non-client rows."""
    ctx = F.col("context")
    train_loss = ctx == F.lit("training")
    test_loss = ctx == F.lit("centralized_test")
    err_ok = F.col("client_id").isNull() | ctx.isin("validation", "centralized_test", "client_aggregated") | ctx.isNull()
    rows = of_existing_runs(metrics, experiments).where(
        ((F.col("name") == "loss") & (train_loss | test_loss)) | (F.col("name").isin("rmse", "mae") & err_ok))
    return rows.groupBy("experiment_id", F.coalesce("round_number", F.lit(0)).cast("int").alias("epoch")).agg(
        F.coalesce(_last("loss", train_loss), _first("loss", test_loss)).alias("loss"),
        _last("rmse", err_ok).alias("rmse"), _last("mae", err_ok).alias("mae"))


def best_epoch(table: DataFrame) -> DataFrame:
    """Flag per run the earliest epoch with the lowest non-NULL RMSE of a history or progress table."""
    best = table.where(F.col("rmse").isNotNull()).groupBy("experiment_id").agg(
        F.min_by("epoch", F.struct("rmse", "epoch")).alias("__best"))
    return table.join(best, "experiment_id", "left").select(
        "experiment_id", "epoch", "rmse",
        F.coalesce((F.col("epoch") == F.col("__best")) & F.col("rmse").isNotNull(), F.lit(False)).alias("is_best"))


def epoch_history(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per run, phase, epoch and name: the last write; the run's epoch count and its last validation epoch."""
    rows = of_existing_runs(metrics, experiments).where(
        F.col("context").isin("training", "validation") & F.col("round_number").isNotNull())
    cells = rows.groupBy("experiment_id", F.col("context").alias("phase"), F.col("round_number").alias("epoch"),
                         "name").agg(F.max_by("value", log_key()).alias("value"))
    per_run = rows.groupBy("experiment_id").agg(
        F.count_distinct("round_number").cast("int").alias("n_epochs"),
        F.max(F.when(F.col("context") == "validation", F.col("round_number"))).alias("__last_val"))
    return cells.join(per_run, "experiment_id").select(
        "experiment_id", "phase", F.col("epoch").cast("int"), "name", "value", "n_epochs",
        F.coalesce((F.col("phase") == "validation") & (F.col("epoch") == F.col("__last_val")),
                   F.lit(False)).alias("last_validation"))


def final_metrics(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per run: RMSE and MAE at the highest round (NULL round as 0 but after a real 0), latest write on ties."""
    key = F.struct(F.coalesce("round_number", F.lit(0)), F.col("round_number").isNull(), F.col("recorded_at"), F.col("id"))
    rows = of_existing_runs(metrics, experiments).where(F.col("name").isin("rmse", "mae"))

    def at_top(n: str) -> Column:
        c = F.col("name") == F.lit(n)
        return F.max_by(F.when(c, F.col("value")), F.when(c, key))

    out = rows.groupBy("experiment_id").agg(
        at_top("rmse").alias("final_rmse"), at_top("mae").alias("final_mae"),
        F.count_if(F.col("name") == "rmse").alias("__r"), F.count_if(F.col("name") == "mae").alias("__m"))
    return out.where((F.col("__r") > 0) & (F.col("__m") > 0)).select("experiment_id", "final_rmse", "final_mae")


def run_outcome(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per federated run: final and best RMSE, best round and its MAE, and first-minus-final improvement."""
    fed = experiments.where(F.col("experiment_type") == F.lit("federated")).select(
        F.col("id").alias("experiment_id"), "n_rounds")
    rows = metrics.where(
        F.col("name").isin("rmse", "mae") & F.col("context").isin("centralized_test", "client_aggregated")
        & F.col("round_number").isNotNull() & (F.col("round_number") >= 1)
    ).join(fed, "experiment_id").where(
        F.col("n_rounds").isNull() | (F.col("round_number") <= F.col("n_rounds")))
    per_round = rows.groupBy("experiment_id", "context", "round_number").agg(
        _last("rmse", F.lit(True)).alias("rmse"), _last("mae", F.lit(True)).alias("mae"))
    has_rmse = F.col("rmse").isNotNull()
    has_mae = F.col("mae").isNotNull()
    per_source = per_round.groupBy("experiment_id", "context").agg(
        F.max_by(F.when(has_rmse, F.col("rmse")), F.when(has_rmse, F.col("round_number"))).alias("final_rmse"),
        F.max_by(F.when(has_mae, F.col("mae")), F.when(has_mae, F.col("round_number"))).alias("final_mae"),
        F.min(F.when(has_rmse, F.col("rmse"))).alias("best_rmse"),
        F.min_by(F.when(has_rmse, F.col("round_number")),
                 F.when(has_rmse, F.struct("rmse", "round_number"))).alias("best_round"),
        F.min_by(F.when(has_rmse, F.col("mae")),
                 F.when(has_rmse, F.struct("rmse", "round_number"))).alias("best_mae"),
        F.min_by(F.when(has_rmse, F.col("rmse")), F.when(has_rmse, F.col("round_number"))).alias("__first_rmse"),
        F.count_if(has_rmse).alias("__n"))
    usable = per_source.where(F.col("__n") > 0)
    # Prefer the centralized test series; client_aggregated is used only without it.
    chosen = usable.groupBy("experiment_id").agg(
        F.min_by("context", F.when(F.col("context") == "centralized_test", 0).otherwise(1)).alias("source")
    ).withColumnRenamed("experiment_id", "__run")
    return usable.join(chosen, (F.col("experiment_id") == F.col("__run"))
                       & (F.col("context") == F.col("source"))).select(
        "experiment_id", F.col("source"), "final_rmse", "final_mae", "best_rmse",
        F.col("best_round").cast("int"), "best_mae",
        (F.col("__first_rmse") - F.col("final_rmse")).alias("improvement"))


def convergence_series(metrics: DataFrame, experiments: DataFrame, name: str = "rmse") -> DataFrame:
    """Per run, one metric's values with a round, in log order, repeats kept, positions from 1."""
    rows = of_existing_runs(metrics, experiments).where(
        (F.col("name") == F.lit(name)) & F.col("round_number").isNotNull()).select(
        "experiment_id", "round_number", "value", "recorded_at", "id")
    ranked = rank_within(rows, ["experiment_id"], log_order(), "position")
    return ranked.select("experiment_id", F.col("position").cast("int"), "round_number", "value", "id")
