"""Analytics over the run table: selection, search, audit, decoding, counts, leaderboards and comparisons.

Every operator answers for the whole table at once.  Orderings that produce a
position use a global rank or a bounded top-k, never a single-task window over
an unbounded input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ordering import global_rank
from shelfwise.functions.ratings import trim_space
from shelfwise.functions.text import duration_text, fixed, iso_timestamp
from shelfwise.schemas import EXPERIMENT_TYPES, STATUSES

EXPERIMENT_COLUMNS = [
    "id", "name", "experiment_type", "status", "created_at", "completed_at", "config", "final_rmse",
    "final_mae", "training_time_seconds", "n_clients", "n_rounds", "aggregation_strategy",
]

# Bounds of a valid run: factors 1..200, rate in (0, 1], regularization in [0, 1], epochs and batch > 0,
# federated clients 2..100 and rounds 1..500; names at most 100 characters.
MAX_NAME_LENGTH = 100
N_FACTORS_RANGE = (1, 200)
N_CLIENTS_RANGE = (2, 100)
N_ROUNDS_RANGE = (1, 500)
# A federated run stored without clients or rounds is read with these defaults.
DEFAULT_N_CLIENTS = 5
DEFAULT_N_ROUNDS = 10


def _lit_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


# ---- selection ---------------------------------------------------------------------------------

def filter_experiments(experiments: DataFrame, id: str | None = None, status: str | None = None,
                       experiment_type: str | None = None) -> DataFrame:
    """Runs equal to every given parameter, newest first with a 1-based position."""
    if status is not None and status not in STATUSES:
        raise ValueError(f"unknown status {status!r}")
    if experiment_type is not None and experiment_type not in EXPERIMENT_TYPES:
        raise ValueError(f"unknown experiment type {experiment_type!r}")
    out = experiments
    for col, value in (("id", id), ("status", status), ("experiment_type", experiment_type)):
        if value is not None:
            out = out.where(F.col(col) == F.lit(value))
    ranked = global_rank(out, [F.col("created_at").desc(), F.col("id").asc()], "__r")
    return ranked.select(*EXPERIMENT_COLUMNS, (F.col("__r") + 1).cast("int").alias("position"))


def search_experiments(experiments: DataFrame, query: str) -> DataFrame:
    """Runs whose lower-cased name contains the lower-cased query as a literal substring."""
    return experiments.where(
        (F.position(F.lower(F.lit(query)), F.lower(F.col("name"))) > 0) if query else F.lit(True)
    ).select("id", "name", "experiment_type", "status", "created_at")


def recent_experiments(experiments: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest runs (ties by id), with position 1 = newest."""
    top = experiments.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(n)
    # At most n rows: numbering them in one task is bounded.
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "id", "name", "experiment_type", "status", "created_at")


# ---- audit and decoding ----------------------------------------------------------------------

def _config_number(key: str) -> Column:
    return F.get_json_object(F.col("config"), f"$.{key}").try_cast("double")


def _is_object(config: Column) -> Column:
    return F.from_json(config, "map<string,string>").isNotNull() & F.ltrim(config).startswith("{")


def audit_experiments(experiments: DataFrame) -> DataFrame:
    """One row per (run, broken rule); a clean run gives none."""
    is_obj = _is_object(F.col("config"))
    fed = F.col("experiment_type") == F.lit("federated")
    nf, lr, reg = _config_number("n_factors"), _config_number("learning_rate"), _config_number("regularization")
    ep, bs = _config_number("n_epochs"), _config_number("batch_size")

    def rule(name: str, broken: Column) -> Column:
        return F.when(broken, F.lit(name))

    rules = F.array(
        rule("blank_name", trim_space(F.col("name")) == F.lit("")),
        rule("name_too_long", F.char_length("name") > MAX_NAME_LENGTH),
        rule("bad_config", ~is_obj),
        rule("bad_n_factors", is_obj & ((nf < N_FACTORS_RANGE[0]) | (nf > N_FACTORS_RANGE[1]))),
        rule("bad_learning_rate", is_obj & ((lr <= 0) | (lr > 1))),
        rule("bad_regularization", is_obj & ((reg < 0) | (reg > 1))),
        rule("bad_n_epochs", is_obj & (ep <= 0)),
        rule("bad_batch_size", is_obj & (bs <= 0)),
        rule("bad_n_clients", fed & ((F.col("n_clients") < N_CLIENTS_RANGE[0]) | (F.col("n_clients") > N_CLIENTS_RANGE[1]))),
        rule("bad_n_rounds", fed & ((F.col("n_rounds") < N_ROUNDS_RANGE[0]) | (F.col("n_rounds") > N_ROUNDS_RANGE[1]))),
        rule("bad_final_rmse", F.col("final_rmse") < 0),
        rule("bad_final_mae", F.col("final_mae") < 0),
        rule("bad_training_time", F.col("training_time_seconds") <= 0),
    )
    return experiments.select("id", F.explode(F.array_compact(rules)).alias("rule"))


def decode_experiments(experiments: DataFrame) -> DataFrame:
    """Typed run records: parsed settings, final scores that exist only with an RMSE, federation defaults."""
    is_obj = _is_object(F.col("config"))

    def setting(key: str, dtype: str) -> Column:
        # A number written as JSON text is not a number, and one beyond the type's range is no setting.
        is_text = F.col("config").rlike(f'"{key}"\\s*:\\s*"')
        v = F.when(is_obj & ~is_text, _config_number(key))
        return v if dtype == "double" else F.when(v == F.floor(v), v.try_cast(dtype))

    has_score = F.col("final_rmse").isNotNull()
    fed = F.col("experiment_type") == F.lit("federated")
    return experiments.select(
        "id", "name", "experiment_type", "status",
        iso_timestamp(F.col("created_at")).alias("created_at"),
        iso_timestamp(F.col("completed_at")).alias("completed_at"),
        setting("n_factors", "int").alias("n_factors"),
        setting("n_epochs", "int").alias("n_epochs"),
        setting("batch_size", "int").alias("batch_size"),
        setting("learning_rate", "double").alias("learning_rate"),
        setting("regularization", "double").alias("regularization"),
        F.when(has_score, F.col("final_rmse")).alias("final_rmse"),
        F.when(has_score, F.coalesce("final_mae", F.lit(0.0))).alias("final_mae"),
        F.when(has_score, F.coalesce("training_time_seconds", F.lit(0.0))).alias("training_time_seconds"),
        F.when(fed, F.coalesce(F.nullif("n_clients", F.lit(0)), F.lit(DEFAULT_N_CLIENTS))).cast("int").alias("n_clients"),
        F.when(fed, F.coalesce(F.nullif("n_rounds", F.lit(0)), F.lit(DEFAULT_N_ROUNDS))).cast("int").alias("n_rounds"),
        "aggregation_strategy",
    )


# ---- counts and headline figures -------------------------------------------------------------

def status_counts(experiments: DataFrame) -> DataFrame:
    st = F.col("status")
    return experiments.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(st == "running").alias("running"),
        F.count_if(st == "completed").alias("completed"),
        F.count_if(st == "failed").alias("failed"),
    )


def _completed(experiments: DataFrame) -> DataFrame:
    return experiments.where(F.col("status") == F.lit("completed"))


def overview(experiments: DataFrame) -> DataFrame:
    """Completed runs: count, mean RMSE (NULL as 0), best non-zero RMSE, mean time (NULL as 0); zeros if none."""
    agg = _completed(experiments).agg(
        F.count(F.lit(1)).alias("completed"),
        F.avg(F.coalesce("final_rmse", F.lit(0.0))).alias("mean_rmse"),
        F.min(F.nullif("final_rmse", F.lit(0.0))).alias("best_rmse"),
        F.avg(F.coalesce("training_time_seconds", F.lit(0.0))).alias("mean_time"))
    return agg.select("completed", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("mean_rmse", "best_rmse", "mean_time")))


def type_distribution(experiments: DataFrame) -> DataFrame:
    counts = experiments.groupBy("experiment_type").agg(F.count(F.lit(1)).alias("runs"))
    total = experiments.agg(F.count(F.lit(1)).alias("__total"))
    # The total is a one-row aggregate.
    return counts.crossJoin(F.broadcast(total)).select(
        "experiment_type", "runs", (F.col("runs") * F.lit(100.0) / F.col("__total")).alias("share_pct"))


def _type_means(experiments: DataFrame) -> DataFrame:
    done = _completed(experiments)
    cols = []
    for t in EXPERIMENT_TYPES:
        is_t = F.col("experiment_type") == F.lit(t)
        for src, dst in (("final_rmse", "rmse"), ("final_mae", "mae"), ("training_time_seconds", "seconds")):
            cols.append(F.coalesce(F.avg(F.when(is_t, F.coalesce(src, F.lit(0.0)))), F.lit(0.0)).alias(f"{t}_{dst}"))
    return done.agg(*cols)


def type_accuracy(experiments: DataFrame) -> DataFrame:
    m = _type_means(experiments)
    c, f = F.col("centralized_rmse"), F.col("federated_rmse")
    gap = F.when(c > 0, F.lit(100.0) * (f - c) / c).otherwise(F.lit(0.0))
    return m.select(
        "centralized_rmse", "centralized_mae", "federated_rmse", "federated_mae",
        gap.alias("gap_pct"),
        F.when((c > 0) & (f > 0), F.when(gap < 0, F.lit("federated")).otherwise(F.lit("centralized"))).alias("winner"))


def type_duration(experiments: DataFrame) -> DataFrame:
    spark = experiments.sparkSession
    types = spark.createDataFrame([(t,) for t in EXPERIMENT_TYPES], "experiment_type string")
    secs = F.coalesce("training_time_seconds", F.lit(0.0))
    stats = _completed(experiments).groupBy("experiment_type").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(secs).alias("m"), F.min(secs).alias("lo"), F.max(secs).alias("hi"))
    r2 = lambda c: F.round(F.coalesce(c, F.lit(0.0)).cast("decimal(38,18)"), 2).cast("double")
    # Two fixed types on the left; the right side holds one row per distinct type.
    return types.join(stats, "experiment_type", "left").select(
        "experiment_type", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        r2(F.col("m")).alias("mean_seconds"), r2(F.col("lo")).alias("min_seconds"), r2(F.col("hi")).alias("max_seconds"))


def federation_histograms(experiments: DataFrame) -> DataFrame:
    fed = experiments.where(F.col("experiment_type") == F.lit("federated"))
    dims = fed.select(F.explode(F.array(
        F.struct(F.lit("clients").alias("dimension"), F.col("n_clients").alias("v")),
        F.struct(F.lit("rounds").alias("dimension"), F.col("n_rounds").alias("v")))).alias("d")).select("d.*")
    return dims.groupBy("dimension", F.coalesce(F.col("v").cast("string"), F.lit("Unknown")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("runs"))


# ---- leaderboards ------------------------------------------------------------------------------

LEADERBOARD_FIELDS = ("final_rmse", "final_mae", "training_time_seconds", "created_at")
LEADERBOARD_LIMITS = (10, 25, 50)


def _board_order(field: str, direction: str) -> list[Column]:
    if field not in LEADERBOARD_FIELDS:
        raise ValueError(f"unknown leaderboard field {field!r}")
    if direction not in ("asc", "desc"):
        raise ValueError(f"unknown direction {direction!r}")
    key = F.col(field) if field == "created_at" else F.coalesce(F.col(field), F.lit(0.0))
    key = key.asc() if direction == "asc" else key.desc()
    return [key, F.col("created_at").desc(), F.col("id").asc()]


def leaderboard(experiments: DataFrame, field: str = "final_rmse", direction: str = "asc",
                limit: int = 10) -> DataFrame:
    """Top completed runs by a score, time or creation date; NULL scores count as 0; ranked from 1."""
    if limit not in LEADERBOARD_LIMITS:
        raise ValueError(f"limit must be one of {LEADERBOARD_LIMITS}")
    order = _board_order(field, direction)
    top = _completed(experiments).orderBy(*order).limit(limit)
    # The top-k holds at most 50 rows: numbering them in one task is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "name", "experiment_type", "final_rmse", "final_mae", "training_time_seconds", "created_at")


def leaderboard_text(board: DataFrame) -> DataFrame:
    """The leaderboard as display text: 4 decimals for errors, 2 for time, 'N/A' for NULL."""
    na = lambda c: F.coalesce(c, F.lit("N/A"))
    return board.select(
        F.col("rank").cast("string").alias("rank"), "name", "experiment_type",
        na(fixed(F.col("final_rmse"), 4)).alias("final_rmse"),
        na(fixed(F.col("final_mae"), 4)).alias("final_mae"),
        na(fixed(F.col("training_time_seconds"), 2)).alias("training_time_seconds"))


def summary_report(experiments: DataFrame, best: int = 5) -> DataFrame:
    """One record: run counts, per-type means over completed runs and the best runs by RMSE (NULL as 0)."""
    counts = experiments.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "completed").alias("completed_runs"),
        F.count_if(F.col("experiment_type") == "centralized").alias("centralized_runs"),
        F.count_if(F.col("experiment_type") == "federated").alias("federated_runs"))
    order = _board_order("final_rmse", "asc")
    top = _completed(experiments).orderBy(*order).limit(best).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "id", "name", "final_rmse")
    best_runs = top.agg(F.sort_array(F.collect_list(F.struct("position", "id", "name", "final_rmse"))).alias("best_runs"))
    return counts.crossJoin(_type_means(experiments)).crossJoin(best_runs).select(
        "total_runs", "completed_runs", "centralized_runs", "federated_runs",
        "centralized_rmse", "centralized_mae", "centralized_seconds",
        "federated_rmse", "federated_mae", "federated_seconds",
        F.coalesce("best_runs", F.array().cast("array<struct<position:int,id:string,name:string,final_rmse:double>>")).alias("best_runs"))


# ---- comparisons against a baseline run ---------------------------------------------------------

def creation_order(experiments: DataFrame, where: Column | None = None) -> DataFrame:
    """(position, id) of runs in creation order (ties by id), positions from 1."""
    runs = experiments if where is None else experiments.where(where)
    ranked = global_rank(runs.select("id", "created_at"), [F.col("created_at").asc(), F.col("id").asc()], "__r")
    return ranked.select((F.col("__r") + 1).cast("int").alias("position"), "id")


def _chosen(experiments: DataFrame, chosen: DataFrame, baseline_id: str | None, cols: list[str]) -> DataFrame:
    """Listed runs that exist, with the baseline row's columns as b_<col>; empty when the baseline is unknown."""
    listed = chosen.join(experiments.select("id", *cols), "id")
    if baseline_id is None:
        base = chosen.where(F.col("position") == F.lit(1)).select("id")
    else:
        base = experiments.sparkSession.createDataFrame([(baseline_id,)], "id string")
    base = base.join(experiments.select("id", *cols), "id").select(*(F.col(c).alias(f"b_{c}") for c in cols)).limit(1)
    # The baseline is a single row.
    return listed.crossJoin(F.broadcast(base))


def _delta(v: Column, b: Column) -> Column:
    return F.when(v.isNotNull() & b.isNotNull() & (b != 0), F.lit(100.0) * (v - b) / b)


def _verdict(delta: Column) -> Column:
    return (F.when(delta.isNull() | (F.abs(delta) < 0.5), F.lit("same"))
            .when(delta < 0, F.lit("better")).otherwise(F.lit("worse")))


def compare_accuracy(experiments: DataFrame, chosen: DataFrame, baseline_id: str | None = None) -> DataFrame:
    """Per listed run and metric (rmse, mae): value, baseline value, percent change and verdict."""
    j = _chosen(experiments, chosen, baseline_id, ["final_rmse", "final_mae"])
    long = j.select("position", "id", F.explode(F.array(
        F.struct(F.lit("rmse").alias("metric"), F.col("final_rmse").alias("value"), F.col("b_final_rmse").alias("baseline")),
        F.struct(F.lit("mae").alias("metric"), F.col("final_mae").alias("value"), F.col("b_final_mae").alias("baseline")),
    )).alias("m")).select("position", "id", "m.*")
    d = _delta(F.col("value"), F.col("baseline"))
    return long.select(F.col("position").cast("int"), "id", "metric", "value", "baseline",
                       d.alias("delta_pct"), _verdict(d).alias("verdict"))


def compare_duration(experiments: DataFrame, chosen: DataFrame, baseline_id: str | None = None) -> DataFrame:
    """Per listed run: seconds, change against the baseline, verdict, the fastest run and readable duration."""
    j = _chosen(experiments, chosen, baseline_id, ["training_time_seconds"])
    fastest = j.agg(F.min_by("position", F.struct(
        F.col("training_time_seconds").isNull(), F.col("training_time_seconds"), F.col("position"))).alias("fastest_position"))
    d = _delta(F.col("training_time_seconds"), F.col("b_training_time_seconds"))
    # One-row aggregate: safe to broadcast.
    return j.crossJoin(F.broadcast(fastest)).select(
        F.col("position").cast("int"), "id", F.col("training_time_seconds").alias("seconds"),
        d.alias("delta_pct"), _verdict(d).alias("verdict"),
        (F.col("position") == F.col("fastest_position")).alias("fastest"),
        duration_text(F.col("training_time_seconds")).alias("duration"))


def compare_scale(experiments: DataFrame, chosen: DataFrame, baseline_id: str | None = None) -> DataFrame:
    """Per listed run: clients and rounds against the baseline, and 100 * rmse / rounds efficiency."""
    j = _chosen(experiments, chosen, baseline_id, ["n_clients", "n_rounds", "final_rmse"])
    r = F.coalesce(F.col("final_rmse"), F.lit(0.0))
    n = F.coalesce(F.col("n_rounds"), F.lit(1))
    return j.select(
        F.col("position").cast("int"), "id", "n_clients", "n_rounds",
        _delta(F.col("n_clients").cast("double"), F.col("b_n_clients").cast("double")).alias("clients_delta_pct"),
        _delta(F.col("n_rounds").cast("double"), F.col("b_n_rounds").cast("double")).alias("rounds_delta_pct"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.lit(100.0) * r / n).alias("efficiency"))
