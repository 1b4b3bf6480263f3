"""Drift between rating sets, cross-checks of the run store, migration and import from files."""

import os
import tempfile

import pytest

from shelfwise import schemas
from shelfwise.operators.drift import dataset_drift
from shelfwise.operators.reconcile import reconcile_store
from shelfwise.plans import preparation
from shelfwise.sources import tables
from tests.compare import diff, duck

MISSING_ROUNDS = """
WITH runs AS (SELECT *, CASE WHEN experiment_type = 'federated' THEN n_rounds ELSE TRY_CAST(config->>'n_epochs' AS INT) END AS total,
                     CASE WHEN experiment_type = 'federated' THEN 1 ELSE 0 END AS first FROM experiments WHERE status = 'completed'),
wanted AS (SELECT id, unnest(range(first, first + total)) AS r FROM runs WHERE id IN (SELECT experiment_id FROM metrics))
SELECT id AS experiment_id, 'missing_rounds' AS finding, count(*) AS n FROM wanted
WHERE NOT EXISTS (SELECT 1 FROM metrics m WHERE m.experiment_id = wanted.id AND m.round_number = wanted.r) GROUP BY id
UNION ALL SELECT id, 'no_metrics', 1 FROM experiments WHERE status = 'completed' AND id NOT IN (SELECT experiment_id FROM metrics)
"""


def test_drift_counts_each_side_and_swaps(spark):
    schema = "user_id string, book_id string, rating double"
    old = spark.createDataFrame([("u", "a", 3.0), ("u", "a", 3.0), ("v", "a", 1.0)], schema)
    new = spark.createDataFrame([("u", "a", 3.0), ("u", "b", 2.0)], schema)
    rows = {tuple(r) for r in dataset_drift(old, new).collect()}
    assert rows == {
        ("user", "v", None, None, 1, 0, "left"), ("item", None, "b", None, 0, 1, "entered"),
        ("rating", "u", "a", 3.0, 2, 1, "left"), ("rating", "v", "a", 1.0, 1, 0, "left"), ("rating", "u", "b", 2.0, 0, 1, "entered")}
    turned = {"left": "entered", "entered": "left"}
    assert {(*r[:4], r[5], r[4], turned[r[6]]) for r in rows} == {tuple(r) for r in dataset_drift(new, old).collect()}
    assert dataset_drift(old, old).count() == 0


def test_nothing_leaves_a_growing_core(spark, sf001):
    assert {r["change"] for r in preparation.core_drift(spark, sf001).select("change").distinct().collect()} <= {"entered"}


def test_reconcile_findings(spark):
    run = lambda id, status, rmse, rounds=None: (id, id, "federated", status, None, None, "{}", rmse, None, None, 2, rounds, None)
    runs = spark.createDataFrame([run("ok", "completed", 1.0, 2), run("score", "completed", 2.0), run("state", "running", None),
                                  run("quiet", "pending", None)], schemas.EXPERIMENTS)
    log = spark.createDataFrame([(i, e, "rmse", 1.0, None, r, None, None) for i, (e, r) in enumerate(
        [("ok", 1), ("ok", 1), ("gone", 1)])], schemas.METRICS)
    names = schemas.RUN_EVENTS.names
    event = lambda i, e, seq, kind, rmse=None: tuple(
        {"event_id": i, "experiment_id": e, "seq": seq, "kind": kind, "rmse": rmse}.get(c) for c in names)
    kind_of_id = str if schemas.RUN_EVENTS["event_id"].dataType.simpleString() == "string" else int
    events = [event(kind_of_id(i), *rest) for i, rest in enumerate([
        ("ok", 1, "start"), ("ok", 2, "complete", 1.0), ("score", 1, "start"), ("score", 2, "complete", 1.0),
        ("state", 1, "start"), ("state", 2, "fail"), ("gone", 1, "start")])]
    found = {tuple(r) for r in reconcile_store(runs, log, spark.createDataFrame(events + events[-1:], schemas.RUN_EVENTS)).collect()}
    assert found == {("ok", "missing_rounds", 1), ("score", "wrong_score", 1), ("score", "no_metrics", 1),
                     ("state", "wrong_status", 1), ("gone", "unknown_run", 2)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reconcile_metrics_match_sql(spark, data_root, which):
    folder = os.path.join(data_root, which)
    found = reconcile_store(tables.experiments(spark, folder), tables.metrics(spark, folder), tables.run_events(spark, folder))
    problem = diff(found.where("finding in ('missing_rounds', 'no_metrics')"), duck(folder), MISSING_ROUNDS)
    assert problem is None, problem
