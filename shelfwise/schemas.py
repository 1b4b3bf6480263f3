"""Explicit schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

INTERACTIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("book_id", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("is_read", T.BooleanType()),
    T.StructField("rating", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("date_added", T.TimestampNTZType()),
    T.StructField("date_updated", T.TimestampNTZType()),
    T.StructField("read_at", T.TimestampNTZType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("experiment_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
    T.StructField("config", T.StringType()),
    T.StructField("final_rmse", T.DoubleType()),
    T.StructField("final_mae", T.DoubleType()),
    T.StructField("training_time_seconds", T.DoubleType()),
    T.StructField("n_clients", T.IntegerType()),
    T.StructField("n_rounds", T.IntegerType()),
    T.StructField("aggregation_strategy", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("context", T.StringType()),
    T.StructField("round_number", T.IntegerType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

RUN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("total_epochs", T.IntegerType()),
    T.StructField("total_rounds", T.IntegerType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("message", T.StringType()),
    T.StructField("at", T.TimestampNTZType()),
])

RUN_SUMMARIES = T.StructType([
    T.StructField(name, T.StringType())
    for name in (
        "experiment", "seed", "client_group", "n_factors", "lr", "weight_decay", "batch_size",
        "epochs_trained", "equivalent_epochs", "num_clients", "num_rounds", "test_rmse", "test_mae",
        "duration_seconds",
    )
])

RUN_HISTORIES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

CLIENT_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("client_id", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("num_examples", T.LongType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("eval_rmse", T.DoubleType()),
    T.StructField("eval_mae", T.DoubleType()),
    T.StructField("eval_loss", T.DoubleType()),
    T.StructField("replied_at", T.TimestampNTZType()),
])

PARAMETERS = T.StructType([
    T.StructField("experiment_id", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("client_id", T.IntegerType()),
    T.StructField("side", T.StringType()),
    T.StructField("idx", T.LongType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.DoubleType())),
])

# A model is one table: one 'global' row (mu in bias, empty factors), then 'user' and 'item' rows.
MODEL = T.StructType([
    T.StructField("side", T.StringType()),
    T.StructField("idx", T.LongType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.DoubleType())),
])

# History documents: section -> round key -> metric -> value.
HISTORY_BODY = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField(
        "history",
        T.MapType(T.StringType(), T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
    ),
])

TABLES = {
    "interactions": INTERACTIONS,
    "experiments": EXPERIMENTS,
    "metrics": METRICS,
    "run_events": RUN_EVENTS,
    "run_summaries": RUN_SUMMARIES,
    "run_histories": RUN_HISTORIES,
    "client_replies": CLIENT_REPLIES,
    "parameters": PARAMETERS,
}

EXPERIMENT_TYPES = ("centralized", "federated")
STATUSES = ("pending", "running", "completed", "failed")
