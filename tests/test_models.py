"""Model operators against small NumPy computations and the hand-checked cases."""

import math

import numpy as np
import pytest
from shelfwise.operators import model as MD
from shelfwise.plans import modeling
from shelfwise.session import cut

MODEL_SCHEMA = "side string, idx long, bias double, factors array<double>"


def test_error_metrics_example(spark):
    preds = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0), (5.0, 3.0), (1.0, 3.0)], "prediction double, rating double")
    m = MD.error_metrics(preds).first()
    assert m["n"] == 4 and math.isclose(m["rmse"], math.sqrt(2.5)) and math.isclose(m["mae"], 1.5)


def test_error_metrics_reject_empty_and_nan(spark):
    with pytest.raises(ValueError):
        MD.error_metrics(spark.createDataFrame([], "prediction double, rating double"))
    with pytest.raises(ValueError):
        MD.error_metrics(spark.createDataFrame([(float("nan"), 1.0)], "prediction double, rating double"))


def _small_model(spark, rng, users=4, items=3, k=2):
    rows = [("global", 0, 3.5, [])]
    rows += [("user", u, float(rng.normal()), rng.normal(size=k).tolist()) for u in range(users)]
    rows += [("item", i, float(rng.normal()), rng.normal(size=k).tolist()) for i in range(items)]
    return spark.createDataFrame(rows, MODEL_SCHEMA), rows


def test_predict_matches_numpy(spark):
    rng = np.random.default_rng(1)
    model, rows = _small_model(spark, rng)
    p = {(r[0], r[1]): (r[2], np.array(r[3])) for r in rows}
    data = spark.createDataFrame([(0, 1, 4.0), (3, 2, 2.0), (2, 0, 5.0), (9, 0, 1.0)],
                                 "user_idx long, item_idx long, rating double")
    got = {(r["user_idx"], r["item_idx"]): r["prediction"] for r in MD.predict(data, model).collect()}
    assert set(got) == {(0, 1), (3, 2), (2, 0)}  # user 9 has no parameters
    for (u, i), v in got.items():
        want = 3.5 + p[("user", u)][0] + p[("item", i)][0] + p[("user", u)][1] @ p[("item", i)][1]
        assert math.isclose(v, want, rel_tol=1e-12)


def test_gradient_step_matches_numpy(spark):
    rng = np.random.default_rng(2)
    model, rows = _small_model(spark, rng)
    batch = [(0, 1, 4.0), (0, 2, 3.0), (1, 1, 5.0), (3, 0, 2.0), (3, 0, 1.0)]
    data = spark.createDataFrame(batch, "user_idx long, item_idx long, rating double")
    theta = {(r[0], r[1]): [r[2], np.array(r[3], dtype=float)] for r in rows}
    grads = {key: [0.0, np.zeros_like(v[1])] for key, v in theta.items()}
    mu = theta[("global", 0)][0]
    for u, i, r in batch:
        bu, pu = theta[("user", u)]
        bi, qi = theta[("item", i)]
        e = mu + bu + bi + pu @ qi - r
        grads[("global", 0)][0] += e
        grads[("user", u)][0] += e
        grads[("item", i)][0] += e
        grads[("user", u)][1] = grads[("user", u)][1] + e * qi
        grads[("item", i)][1] = grads[("item", i)][1] + e * pu
    b = len(batch)
    got = {(r["side"], r["idx"]): (r["bias"], np.array(r["factors"])) for r in MD.gradient_step(model, data).collect()}
    for key, (bias, vec) in theta.items():
        g_b = 2 / b * grads[key][0] + 0.003 * bias
        g_v = 2 / b * grads[key][1] + 0.003 * vec
        assert math.isclose(got[key][0], bias - 0.02 * g_b / (abs(g_b) + 1e-8), rel_tol=1e-9, abs_tol=1e-12)
        np.testing.assert_allclose(got[key][1], vec - 0.02 * g_v / (np.abs(g_v) + 1e-8), rtol=1e-9, atol=1e-12)


def test_three_adam_steps_match_numpy(spark):
    rng = np.random.default_rng(4)
    model, rows = _small_model(spark, rng)
    batches = [[(0, 1, 4.0), (0, 2, 3.0), (1, 1, 5.0)], [(3, 0, 2.0), (3, 0, 1.0)], [(0, 1, 1.0), (2, 2, 5.0)]]
    theta = {(r[0], r[1]): np.array([r[2], *r[3]], dtype=float) for r in rows}
    first, second = ({key: np.zeros_like(v) for key, v in theta.items()} for _ in range(2))
    for t, batch in enumerate(batches, 1):
        grads = {key: 0.003 * v for key, v in theta.items()}
        for u, i, r in batch:
            p, q = theta["user", u], theta["item", i]
            e = 2 / len(batch) * (theta["global", 0][0] + p[0] + q[0] + p[1:] @ q[1:] - r)
            grads["global", 0] = grads["global", 0] + e
            grads["user", u] = grads["user", u] + e * np.array([1, *q[1:]])
            grads["item", i] = grads["item", i] + e * np.array([1, *p[1:]])
        for key, g in grads.items():
            first[key] = 0.9 * first[key] + 0.1 * g
            second[key] = 0.999 * second[key] + 0.001 * g ** 2
            theta[key] = theta[key] - 0.02 * (first[key] / (1 - 0.9 ** t)) / (np.sqrt(second[key] / (1 - 0.999 ** t)) + 1e-8)
        model = cut(MD.adam_step(model, spark.createDataFrame(batch, "user_idx long, item_idx long, rating double")))
    for r in model.collect():
        np.testing.assert_allclose([r["bias"], *r["factors"]], theta[r["side"], r["idx"]], rtol=1e-9, atol=1e-12)
        assert r["steps"] == 3


def test_init_model_distribution_and_repeatability(spark):
    train = spark.createDataFrame([(0, 0, 4.0), (1, 1, 2.0)], "user_idx long, item_idx long, rating double")
    m = MD.init_model(train, 300, 200, 20, seed=5)
    values = np.array([v for r in m.where("side != 'global'").collect() for v in r["factors"]])
    assert abs(values.mean()) <= 4 * 0.01 / math.sqrt(values.size)
    assert abs(values.std(ddof=1) - 0.01) <= 0.05 * 0.01
    assert m.where("side = 'global'").first()["bias"] == 3.0
    again = MD.init_model(train, 300, 200, 20, seed=5)
    assert sorted(map(tuple, m.collect())) == sorted(map(tuple, again.collect()))


def test_tuning_tests_only_the_model_with_the_lowest_validation_error(spark, sf001, tmp_path):
    settings = [(4, 0.003), (2, 0.003), (4, 0.003)]
    rows = modeling.tuned_model(spark, sf001, settings, epochs=1, model_dir=str(tmp_path / "model")).collect()
    assert [(r["n_factors"], r["regularization"]) for r in rows] == [(2, 0.003), (4, 0.003)]
    best = min(rows, key=lambda r: r["val_rmse"])
    assert [r["chosen"] for r in rows] == [r is best for r in rows] == [r["test_rmse"] is not None for r in rows]
    written = spark.read.parquet(str(tmp_path / "model")).where("side = 'item'").first()
    assert len(written["factors"]) == best["n_factors"]
    with pytest.raises(ValueError, match="out of bounds"):
        modeling.tuned_model(spark, sf001, [(201, 0.1)])


def test_tuning_scores_models_only_after_their_last_epoch(spark, sf001, monkeypatch):
    scored = []
    monkeypatch.setattr(modeling.BT, "model_errors", lambda *given, errors=modeling.BT.model_errors: scored.append(given) or errors(*given))
    rows = modeling.tuned_model(spark, sf001, [(2, 0.003), (3, 0.003)], epochs=3).collect()
    assert len(scored) == 1 and all(r["val_rmse"] > 0 for r in rows)
