"""Hand-checked cases of the metric-log analytics."""

import datetime as dt
import math

from shelfwise.operators import metric_log as M

T0 = dt.datetime(2025, 1, 1)
SCHEMA = ("id long, experiment_id string, name string, value double, context string, round_number int, "
          "client_id string, recorded_at timestamp_ntz")


def _runs(spark, *ids, kind="federated", n_rounds=None):
    return spark.createDataFrame([(i, kind, n_rounds) for i in ids], "id string, experiment_type string, n_rounds int")


def _log(spark, rows):
    return spark.createDataFrame(
        [(i + 1, *r[:6], T0 + dt.timedelta(seconds=i)) for i, r in enumerate(rows)], SCHEMA)


def test_latest_write_wins_in_epoch_history(spark):
    log = _log(spark, [("e", "rmse", 0.5, "validation", 0, None), ("e", "rmse", 0.3, "validation", 0, None)])
    row = M.epoch_history(log, _runs(spark, "e")).first()
    assert row["value"] == 0.3 and row["n_epochs"] == 1 and row["last_validation"]


def test_final_metric_at_highest_round(spark):
    log = _log(spark, [("e", "rmse", 0.9, "x", 2, None), ("e", "rmse", 0.85, "x", 3, None),
                       ("e", "rmse", 1.0, "x", 1, None), ("e", "mae", 0.7, "x", 1, None),
                       ("g", "rmse", 0.5, "x", 1, None)])
    rows = {r["experiment_id"]: r for r in M.final_metrics(log, _runs(spark, "e", "g")).collect()}
    assert rows["e"]["final_rmse"] == 0.85 and "g" not in rows


def test_run_outcome_example(spark):
    log = _log(spark, [("e", "rmse", v, "centralized_test", r, None) for r, v in [(1, 1.2), (2, 0.95), (3, 1.0)]])
    o = M.run_outcome(log, _runs(spark, "e")).first()
    assert (o["final_rmse"], o["best_round"], o["best_rmse"]) == (1.0, 2, 0.95)
    assert math.isclose(o["improvement"], 0.2)


def test_client_means_and_variance(spark):
    log = _log(spark, [("e", "rmse", 1.0, "client", 1, "a"), ("e", "rmse", 0.8, "client", 2, "a"),
                       ("e", "rmse", 0.9, "client", 1, "b"), ("e", "rmse", 0.7, "client", 3, "b"),
                       ("e", "rmse", 0.6, "client", 4, "b"), ("e", "rmse", 0.6, "client", 5, "b")])
    comp = {r["client_id"]: r for r in M.client_comparison(log, _runs(spark, "e")).collect()}
    assert math.isclose(comp["a"]["mean_value"], 0.9) and comp["a"]["latest_value"] == 0.8
    assert comp["b"]["mean_rank"] == 1 and comp["a"]["mean_rank"] == 2
    var = M.contribution_variance(log, _runs(spark, "e")).first()
    assert var["clients"] == 2 and var["variance"] == 1.0


def test_metric_statistics_example(spark):
    log = _log(spark, [("e", "rmse", v, "validation", i, None) for i, v in enumerate([1.25, 0.5, 2.0, 0.75])])
    s = M.metric_statistics(log, _runs(spark, "e")).first()
    assert (s["min_value"], s["max_value"], s["count"]) == (0.5, 2.0, 4)


def test_best_epoch_earliest_on_ties(spark):
    log = _log(spark, [("e", "rmse", v, "validation", i, None) for i, v in enumerate([0.9, 0.7, 0.7, None])
                       if v is not None] + [("e", "loss", 0.5, "training", 3, None)])
    flags = {r["epoch"]: r["is_best"] for r in M.best_epoch(M.history_table(log, _runs(spark, "e"))).collect()}
    assert flags == {0: False, 1: True, 2: False, 3: False}


def test_null_round_comes_last_in_log_order(spark):
    log = _log(spark, [("e", "rmse", 0.4, None, None, None), ("e", "rmse", 0.9, None, 0, None)])
    h = M.history_table(log, _runs(spark, "e")).first()
    assert h["epoch"] == 0 and h["rmse"] == 0.4
