"""Run-store maintenance: registration, appends, state transitions, deletes, upserts and migrations.

Parquet has no keys, cascades or MERGE, so every operator takes the current
tables and returns the new ones; keys are enforced with semi- and anti-joins.
Callers write results as new snapshots and never overwrite a table they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratings import trim_space
from shelfwise.functions.ordering import global_rank
from shelfwise.operators.histories import summary_type, text_count, text_number, uuid_from
from shelfwise.operators.runs import EXPERIMENT_COLUMNS, N_CLIENTS_RANGE, N_FACTORS_RANGE, N_ROUNDS_RANGE
from shelfwise.operators.metric_log import METRIC_COLUMNS

MODEL_TYPE = "biased_svd"
AGGREGATION = "fedavg"


# ---- registration ------------------------------------------------------------------------------

def requests_from_summaries(run_summaries: DataFrame) -> DataFrame:
    """Creation requests from the distinct summary rows, numbers parsed from text ('10.0' is 10)."""
    s = run_summaries.distinct()
    etype = summary_type(F.col("experiment"))
    fed = etype == F.lit("federated")
    return s.select(
        etype.alias("experiment_type"),
        F.col("experiment").alias("label"), F.col("client_group"),
        text_count(F.col("n_factors")).alias("n_factors"),
        text_number(F.col("lr")).alias("learning_rate"),
        text_number(F.col("weight_decay")).alias("regularization"),
        text_count(F.col("epochs_trained")).alias("n_epochs"),
        text_count(F.col("batch_size")).alias("batch_size"),
        text_count(F.col("seed")).alias("random_seed"),
        F.when(fed, text_count(F.col("num_clients"))).alias("n_clients"),
        F.when(fed, text_count(F.col("num_rounds"))).alias("n_rounds"),
        fed.alias("__fed"))


def request_rule(fed: Column | None = None) -> Column:
    """First rule a request breaks (NULL when valid): unparseable values, then bounds."""
    fed = F.col("__fed") if fed is None else fed
    c = F.col
    return (
        F.when(c("n_factors").isNull() | c("learning_rate").isNull() | c("regularization").isNull()
               | c("n_epochs").isNull() | c("batch_size").isNull() | c("random_seed").isNull(), F.lit("unparseable"))
        .when(fed & (c("n_clients").isNull() | c("n_rounds").isNull()), F.lit("unparseable"))
        .when((c("n_factors") < N_FACTORS_RANGE[0]) | (c("n_factors") > N_FACTORS_RANGE[1]), F.lit("bad_n_factors"))
        .when((c("learning_rate") <= 0) | (c("learning_rate") > 1), F.lit("bad_learning_rate"))
        .when((c("regularization") < 0) | (c("regularization") > 1), F.lit("bad_regularization"))
        .when(c("n_epochs") <= 0, F.lit("bad_n_epochs"))
        .when(c("batch_size") <= 0, F.lit("bad_batch_size"))
        .when(fed & ((c("n_clients") < N_CLIENTS_RANGE[0]) | (c("n_clients") > N_CLIENTS_RANGE[1])), F.lit("bad_n_clients"))
        .when(fed & ((c("n_rounds") < N_ROUNDS_RANGE[0]) | (c("n_rounds") > N_ROUNDS_RANGE[1])), F.lit("bad_n_rounds"))
    )


def config_json() -> Column:
    return F.to_json(F.struct(
        F.lit(MODEL_TYPE).alias("model_type"), "n_factors", "learning_rate", "regularization", "n_epochs",
        "batch_size", "random_seed"))


def register_experiments(requests: DataFrame, registered_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted pending runs, rejected requests with their rule).

    Ids are md5-derived from the registration time and the request, so distinct
    requests registered together get distinct ids.
    """
    at = F.current_timestamp().cast("timestamp_ntz") if registered_at is None else registered_at
    checked = requests.withColumn("rule", request_rule())
    rejected = checked.where(F.col("rule").isNotNull()).drop("__fed")
    ok = checked.where(F.col("rule").isNull())
    fed = F.col("__fed")
    accepted = ok.select(
        uuid_from(F.lit("register"), at, *(F.col(c) for c in (
            "experiment_type", "label", "client_group", "n_factors", "learning_rate", "regularization",
            "n_epochs", "batch_size", "random_seed", "n_clients", "n_rounds"))).alias("id"),
        "experiment_type", F.lit("pending").alias("status"), at.alias("created_at"),
        "n_factors", "learning_rate", "regularization", "n_epochs", "batch_size", "random_seed",
        "n_clients", "n_rounds",
        F.when(fed, F.lit(AGGREGATION)).alias("aggregation_strategy"),
        config_json().alias("config"),
        F.format_string("%s seed %d (%s)", F.col("label"), F.col("random_seed"), F.col("client_group")).alias("name"))
    return accepted, rejected


def as_experiment_rows(accepted: DataFrame) -> DataFrame:
    """Accepted registrations in the run-table layout."""
    return accepted.select(
        "id", "name", "experiment_type", "status", "created_at",
        F.lit(None).cast("timestamp_ntz").alias("completed_at"), "config",
        F.lit(None).cast("double").alias("final_rmse"), F.lit(None).cast("double").alias("final_mae"),
        F.lit(None).cast("double").alias("training_time_seconds"),
        F.col("n_clients").cast("int"), F.col("n_rounds").cast("int"), "aggregation_strategy")


# ---- metric appends ----------------------------------------------------------------------------

def append_metrics(incoming: DataFrame, experiments: DataFrame) -> DataFrame:
    """(id, accepted, reason) for each incoming row: 'unknown_run', then 'no_name', else accepted."""
    runs = experiments.select(F.col("id").alias("experiment_id"), F.lit(True).alias("__known"))
    j = incoming.join(runs, "experiment_id", "left")
    reason = (F.when(F.col("__known").isNull(), F.lit("unknown_run"))
              .when(F.coalesce(trim_space(F.col("name")), F.lit("")) == F.lit(""), F.lit("no_name")))
    return j.select("id", reason.isNull().alias("accepted"), reason.alias("reason"), *(
        F.col(c).alias(f"__{c}") for c in METRIC_COLUMNS if c != "id"))


def accepted_rows(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("accepted")).select(
        "id", *(F.col(f"__{c}").alias(c) for c in METRIC_COLUMNS if c != "id"))


def rejected_rows(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(~F.col("accepted")).select(
        "id", *(F.col(f"__{c}").alias(c) for c in METRIC_COLUMNS if c != "id"), "reason")


# ---- state transitions ---------------------------------------------------------------------------

COMMANDS = ("start", "complete", "fail")


def command_events(run_events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Commands of existing runs, each event id once."""
    cmds = run_events.where(F.col("kind").isin(*COMMANDS)).dropDuplicates(["event_id"])
    return cmds.join(experiments.select(F.col("id").alias("experiment_id")), "experiment_id", "left_semi")


def apply_transitions(experiments: DataFrame, run_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new run rows with a rejected count, rejected commands).

    Per run, in seq order: a pending run starts at its first start; a running
    run (stored or just started) takes its first complete or fail after that.
    Every other command is rejected.  Only aggregates per run are needed.
    """
    cmds = command_events(run_events, experiments)
    state = experiments.select(F.col("id").alias("experiment_id"), F.col("status").alias("__s0"))
    c = cmds.join(state, "experiment_id")
    order = F.struct("seq", "event_id")
    first_start = c.where((F.col("kind") == "start") & (F.col("__s0") == "pending")).groupBy("experiment_id").agg(
        F.min(order).alias("__start"))
    c = c.join(first_start, "experiment_id", "left")
    running_from = F.when(F.col("__s0") == "running", F.lit(True)).when(
        (F.col("__s0") == "pending") & F.col("__start").isNotNull(), order > F.col("__start"))
    ends = c.where(F.col("kind").isin("complete", "fail") & F.coalesce(running_from, F.lit(False)))
    first_end = ends.groupBy("experiment_id").agg(F.min_by(F.struct(
        "event_id", "kind", "at", "rmse", "mae", "seconds"), order).alias("__end"))
    applied = first_start.select("experiment_id", F.col("__start.event_id").alias("event_id")).unionByName(
        first_end.select("experiment_id", F.col("__end.event_id").alias("event_id")))
    rejected = cmds.join(applied, ["experiment_id", "event_id"], "left_anti")
    n_rejected = rejected.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("rejected"))
    e = (experiments.join(first_start.withColumnRenamed("experiment_id", "id"), "id", "left")
         .join(first_end.withColumnRenamed("experiment_id", "id"), "id", "left")
         .join(n_rejected.withColumnRenamed("experiment_id", "id"), "id", "left"))
    end = F.col("__end")
    completed = end.isNotNull() & (end["kind"] == "complete")
    failed = end.isNotNull() & (end["kind"] == "fail")
    status = (F.when(completed, F.lit("completed")).when(failed, F.lit("failed"))
              .when(F.col("__start").isNotNull(), F.lit("running")).otherwise(F.col("status")))
    new = e.select(
        "id", "name", "experiment_type", status.alias("status"), "created_at",
        F.when(end.isNotNull(), end["at"]).otherwise(F.col("completed_at")).alias("completed_at"), "config",
        F.when(completed, end["rmse"]).otherwise(F.col("final_rmse")).alias("final_rmse"),
        F.when(completed, end["mae"]).otherwise(F.col("final_mae")).alias("final_mae"),
        F.when(completed, end["seconds"]).otherwise(F.col("training_time_seconds")).alias("training_time_seconds"),
        "n_clients", "n_rounds", "aggregation_strategy",
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))
    return new, rejected


# ---- deletes, upserts, copies -------------------------------------------------------------------

DELETE_MODES = ("runs", "metrics_of_runs", "metric_ids")


def delete_cascade(experiments: DataFrame, metrics: DataFrame, mode: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(runs kept, metrics kept) after removing runs with their metrics, metrics of runs, or metrics by id.

    ``ids`` has one column ``id`` (text run ids, or metric ids for 'metric_ids').
    """
    if mode not in DELETE_MODES:
        raise ValueError(f"mode must be one of {DELETE_MODES}")
    if mode == "metric_ids":
        return experiments, metrics.join(ids.select(F.col("id").cast("long").alias("id")), "id", "left_anti")
    run_ids = ids.select(F.col("id").cast("string").alias("experiment_id"))
    kept_metrics = metrics.join(run_ids, "experiment_id", "left_anti")
    if mode == "metrics_of_runs":
        return experiments, kept_metrics
    kept_runs = experiments.join(run_ids.withColumnRenamed("experiment_id", "id"), "id", "left_anti")
    return kept_runs, kept_metrics


MUTABLE = ("name", "status", "completed_at", "final_rmse", "final_mae", "training_time_seconds")


def upsert_experiments(target: DataFrame, source: DataFrame) -> DataFrame:
    """New ids inserted whole; on a match only the mutable fields take the source's values, NULLs included."""
    t = target.select(*(F.col(c).alias(f"t_{c}") for c in EXPERIMENT_COLUMNS))
    s = source.select(*(F.col(c).alias(f"s_{c}") for c in EXPERIMENT_COLUMNS))
    j = t.join(s, F.col("t_id") == F.col("s_id"), "full_outer")
    in_s = F.col("s_id").isNotNull()
    in_t = F.col("t_id").isNotNull()
    cols = []
    for c in EXPERIMENT_COLUMNS:
        if c == "id":
            cols.append(F.coalesce("t_id", "s_id").alias("id"))
        elif c in MUTABLE:
            cols.append(F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            cols.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    return j.select(*cols)


def insert_missing(source: DataFrame, target: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(new target, copied rows): source rows whose key the target lacks are appended unchanged."""
    copied = source.join(target.select(key), key, "left_anti")
    return target.unionByName(copied), copied


UPDATABLE = ("name", "status", "completed_at", "n_clients", "n_rounds", "aggregation_strategy")
SCORES = ("final_rmse", "final_mae", "training_time_seconds")


def unknown_updates(experiments: DataFrame, updates: DataFrame) -> DataFrame:
    return updates.select("id").join(experiments.select("id"), "id", "left_anti")


def replace_runs(experiments: DataFrame, metrics: DataFrame, updates: DataFrame,
                 new_metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new runs, new metrics): updated fields of existing runs, and all metric rows of updated runs replaced."""
    u = updates.select(*(F.col(c).alias(f"u_{c}") for c in EXPERIMENT_COLUMNS))
    j = experiments.join(u, F.col("id") == F.col("u_id"), "left")
    hit = F.col("u_id").isNotNull()
    has_score = hit & F.col("u_final_rmse").isNotNull()
    cols = []
    for c in EXPERIMENT_COLUMNS:
        if c in UPDATABLE:
            cols.append(F.when(hit, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c))
        elif c in SCORES:
            cols.append(F.when(has_score, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    new_runs = j.select(*cols)
    updated = updates.select(F.col("id").alias("experiment_id"))
    kept = metrics.join(updated, "experiment_id", "left_anti")
    fresh = new_metrics.join(updated, "experiment_id", "left_semi").select(*METRIC_COLUMNS)
    return new_runs, kept.select(*METRIC_COLUMNS).unionByName(fresh)


# ---- migrations -------------------------------------------------------------------------------

def migrate_experiments(experiments: DataFrame) -> DataFrame:
    """Runs for the newer store: non-NULL final values packed as JSON, start and update times."""
    packed = F.to_json(F.struct("final_rmse", "final_mae", "training_time_seconds"))
    return experiments.select(
        "id", "name", "status", packed.alias("metrics"), F.col("created_at").alias("started_at"),
        F.coalesce("completed_at", "created_at").alias("updated_at"), "completed_at")


def upsert_migrated(target: DataFrame, migrated: DataFrame) -> DataFrame:
    """Upsert migrated runs into a newer-store table by id: name, metrics, update and completion times change."""
    t = target.alias("t")
    s = migrated.alias("s")
    j = t.join(s, F.col("t.id") == F.col("s.id"), "full_outer")
    in_s = F.col("s.id").isNotNull()
    out = []
    for c in migrated.columns:
        if c == "id":
            out.append(F.coalesce(F.col("t.id"), F.col("s.id")).alias("id"))
        elif c in ("name", "metrics", "updated_at", "completed_at"):
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("t.id").isNotNull(), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return j.select(*out)


MIGRATED_METRICS = ("id long, experiment_id string, name string, value double, round_number int, "
                    "recorded_at timestamp_ntz, source_id long")


def _reshaped_metrics(metrics: DataFrame, runs: DataFrame, last_id: int = 0) -> DataFrame:
    """Metric rows of the given runs for the newer store, numbered after ``last_id`` in the order of ``source_id``."""
    live = metrics.join(runs.select(F.col("id").alias("experiment_id")), "experiment_id", "left_semi")
    ranked = global_rank(live, [F.col("id").asc()], "__r")
    return ranked.select(
        (F.col("__r") + 1 + last_id).cast("long").alias("id"), "experiment_id", F.lower("name").alias("name"), "value",
        F.coalesce("round_number", F.lit(0)).cast("int").alias("round_number"), "recorded_at",
        F.col("id").alias("source_id"))


def migrate_metrics(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Metric rows of existing runs, lower-cased names, NULL rounds as 0 and new dense ids in old-id order."""
    return _reshaped_metrics(metrics, experiments).drop("source_id")


def append_migrated(target: DataFrame, metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """The newer store's metric log after moving the rows of its runs that it doesn't hold yet, by ``source_id``."""
    fresh = metrics.join(target.select(F.col("source_id").alias("id")), "id", "left_anti")
    last = target.agg(F.max("id").alias("id")).first()["id"] or 0
    return target.unionByName(_reshaped_metrics(fresh, runs, last))
