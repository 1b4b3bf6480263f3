"""Model jobs: initialise, score, step, train and fold in, from the tables of (spark, tables folder).

Stored server models come from the parameters table; by default the jobs use
the stored server model with the most users (latest round, then run id on
ties), which covers the most held-out rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.ordering import global_rank
from shelfwise.operators import block_training as BT
from shelfwise.operators import model as MD
from shelfwise.operators import prepare as P
from shelfwise.operators import training as TR
from shelfwise.operators.drift import snapshot
from shelfwise.operators.recommend import recommend
from shelfwise.plans.preparation import Prepared, prepare_from_tables
from shelfwise.plans.sharding import shards_for
from shelfwise.session import cut, cut_counted, discard, work_path
from shelfwise.sources import tables

DEFAULT_ROUNDS = 10
DEFAULT_FED_CLIENTS = 5
CLIENTS_COMPARED = (2, 5, 10)
BACKTEST_CUTS = ("2026-04-01", "2026-05-01", "2026-06-01")
# (factors, regularization) of the models that tuning compares.
SETTINGS_TRIED = tuple(product((10, 20, 32), (0.0001, 0.003)))


def pick_server_model(parameters: DataFrame) -> tuple[str, int]:
    """(experiment_id, round) of the stored server model with the most user rows."""
    best = (parameters.where(F.col("client_id").isNull())
            .groupBy("experiment_id", "round").agg(F.count_if(F.col("side") == "user").alias("u"))
            .orderBy(F.col("u").desc(), F.col("round").desc(), F.col("experiment_id").asc()).first())
    if best is None:
        raise ValueError("no stored server model")
    return best["experiment_id"], int(best["round"])


def stored_model(spark: SparkSession, tables_dir: str, experiment_id: str | None = None,
                 round_: int | None = None) -> DataFrame:
    params = tables.parameters(spark, tables_dir)
    if experiment_id is None or round_ is None:
        experiment_id, round_ = pick_server_model(params)
    return MD.model_from_parameters(params, experiment_id, round_)


def _split(prepared: Prepared, name: str) -> DataFrame:
    return prepared.dataset.split(name).select(
        F.col("user_idx").cast("long"), F.col("item_idx").cast("long"), F.col("rating").cast("double"))


def write_model(model: DataFrame, path: str, experiment_id: str = "", round_: int = 0) -> None:
    """Write a model table as parameter rows (server model: client_id NULL)."""
    (model.select(F.lit(experiment_id).alias("experiment_id"), F.lit(round_).cast("int").alias("round"),
                  F.lit(None).cast("int").alias("client_id"), "side", "idx", "bias", "factors")
     .write.mode("overwrite").parquet(path))


def client_rows(prepared: Prepared, settings: dict[int, BT.Settings], split: str) -> DataFrame:
    """A split's rows once per model, with the client that holds the row's user; rows of unassigned users are dropped."""
    rows, parts = _split(prepared, split), []
    for model, s in settings.items():
        if s.federated:
            owner = shards_for(prepared, s.clients, s.seed).assignment.select("user_idx", F.col("client_id").cast("int").alias("client"))
            parts.append(rows.join(owner, "user_idx").select(F.lit(model).alias("model"), "client", "user_idx", "item_idx", "rating"))
        else:
            parts.append(rows.select(F.lit(model).alias("model"), F.lit(0).alias("client"), "user_idx", "item_idx", "rating"))
    return reduce(DataFrame.unionByName, parts)


def _by_model(errors: DataFrame) -> dict[int, dict]:
    return {r["model"]: r.asDict() for r in errors.collect()}  # one row per model


@dataclass
class Scored:
    """All models after an epoch or round: what trained them, their written parameters and their scores."""

    trained: BT.Trained
    parameters: DataFrame
    scores: dict[int, dict[str, float]]


def train_and_score(prepared: Prepared, settings: dict[int, BT.Settings], every_step: bool = True) -> Iterator[Scored]:
    """Train all models in the same jobs and score them after every epoch or round, or only when a model ends.

    Centralized: train_loss, val_rmse and val_mae.  Federated: test_rmse and
    test_mae of the server model with users refitted on train, client_rmse and
    client_mae (the chosen clients' validation errors weighted by their rows) and
    client_loss, weighted by their train rows.  A step's tables last until the next one is asked for.
    """
    validation, parameters = cut(client_rows(prepared, settings, "validation")), None
    for trained in BT.train_models(client_rows(prepared, settings, "train"), settings):
        if not every_step and all(settings[m].steps > trained.step for m in trained.means):
            continue
        if parameters is not None:
            discard(parameters)
        parameters, scores = cut(trained.parameters()), {}
        federated = [m for m in trained.means if settings[m].federated]
        due = reduce(Column.__or__, ((F.col("model") == m) & F.col("client").isin(c) for m, c in trained.chosen.items()))
        errors = BT.model_errors(parameters, validation.where(due), ["model", "client"]).collect()  # one row per client
        for m in trained.means:
            own = [e for e in errors if e["model"] == m]
            if not own:
                raise ValueError("no validation rows to score")
            rmse, mae = (sum(e["n"] * e[c] for e in own) / sum(e["n"] for e in own) for c in ("rmse", "mae"))
            losses = [trained.client_losses[m, c] for c in trained.chosen[m]]
            scores[m] = {"client_rmse": rmse, "client_mae": mae, "client_loss": sum(e * n for e, n in losses) / sum(n for _, n in losses)} \
                if settings[m].federated else {"train_loss": trained.losses[m], "val_rmse": rmse, "val_mae": mae}
        for k in {settings[m].n_factors for m in federated}:
            alike = [m for m in federated if settings[m].n_factors == k]
            fit, test = (BT.for_models(_split(prepared, split), alike) for split in ("train", "test"))
            for m, e in _by_model(BT.refitted_errors(parameters.where(F.col("model").isin(alike)), fit, test, k)).items():
                scores[m] |= {"test_rmse": e["rmse"], "test_mae": e["mae"]}
        yield Scored(trained, parameters, scores)


def whole_model(parameters: DataFrame, model: int, prepared: Prepared, k: int) -> DataFrame:
    """One trained model's table with ``k`` factors; users and items without train rows have zero values."""
    rows = parameters.where(F.col("model") == model).drop("model")
    everyone = [rows.sparkSession.range(n).select(F.lit(side).alias("side"), F.col("id").alias("idx"), F.lit(0.0).alias("bias"),
                                                  F.array_repeat(F.lit(0.0), k).alias("factors"))
                for side, n in (("user", prepared.dataset.n_users), ("item", prepared.dataset.n_items))]
    return rows.unionByName(everyone[0].unionByName(everyone[1]).join(rows, ["side", "idx"], "left_anti"))


def fresh_model(spark: SparkSession, tables_dir: str, n_factors: int = MD.DEFAULT_FACTORS, seed: int = 42,
                k: int = 20) -> DataFrame:
    """A new model for the dataset prepared from the interactions table."""
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    return MD.init_model(_split(prepared, "train"), prepared.dataset.n_users, prepared.dataset.n_items,
                         n_factors, seed)


def test_predictions(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Score the prepared test split with the stored server model."""
    model = stored_model(spark, tables_dir)
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    return MD.predict(_split(prepared, "test"), model)


def model_errors(spark: SparkSession, tables_dir: str, split: str = "test", per_client: bool = False,
                 clients: int = 2, k: int = 20, seed: int = 42) -> DataFrame:
    """RMSE, MAE, MSE and count of the stored server model on a prepared split, overall or per client."""
    model = stored_model(spark, tables_dir)
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    preds = MD.predict(_split(prepared, split), model)
    if not per_client:
        return MD.error_metrics(preds).select(
            F.lit(None).cast("int").alias("client_id"), "n", "mse", "rmse", "mae")
    sharded = shards_for(prepared, clients, seed)
    tagged = preds.join(sharded.assignment.select("user_idx", F.col("client_id").cast("int")), "user_idx")
    return MD.error_metrics(tagged, ["client_id"]).select("client_id", "n", "mse", "rmse", "mae")


def one_adam_step(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """One Adam step of the stored server model on the prepared train rows it covers."""
    model = stored_model(spark, tables_dir)
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    return MD.gradient_step(model, _split(prepared, "train"))


def centralized_training(spark: SparkSession, tables_dir: str, n_factors: int = MD.DEFAULT_FACTORS,
                         reg: float = MD.REGULARIZATION, epochs: int = TR.DEFAULT_EPOCHS, seed: int = 42,
                         k: int = 20, model_dir: str | None = None, learning_rate: float = MD.LEARNING_RATE,
                         batch_size: int = 1024) -> DataFrame:
    """Train on the prepared train split; write the final model; return per-epoch loss and validation errors."""
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    settings = {0: BT.Settings(epochs, 1, n_factors, learning_rate, reg, batch_size, seed)}
    history = []
    for step in train_and_score(prepared, settings):
        history.append((step.trained.step - 1, *(step.scores[0][c] for c in ("train_loss", "val_rmse", "val_mae"))))
    write_model(whole_model(step.parameters, 0, prepared, n_factors), model_dir or work_path(spark, "model"))
    return spark.createDataFrame(history, "epoch int, train_loss double, val_rmse double, val_mae double")


def folded_in_score(spark: SparkSession, tables_dir: str, fit: str = "train", score: str = "test",
                    k: int = 20, seed: int = 42) -> DataFrame:
    """Refit users of the stored server model on one prepared split, score another."""
    model = stored_model(spark, tables_dir)
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    return TR.fold_in_score(model, _split(prepared, fit), _split(prepared, score))


def local_client_round(spark: SparkSession, tables_dir: str, clients: int = DEFAULT_FED_CLIENTS, seed: int = 42, k: int = 20,
                       local_epochs: int = 1, experiment_id: str | None = None, round_: int | None = None) -> DataFrame:
    """One round of local training on every client, from a stored server model.

    Each client starts from the stored global mean and item side and from its own
    users' stored values; users and items that the model lacks start afresh.
    Returns the clients' updated parameters, users included, with each client's
    mean squared error before its steps and its train row count.
    """
    stored = cut(stored_model(spark, tables_dir, experiment_id, round_))
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    return clients_trained_from(stored, prepared, clients, seed, local_epochs)


def clients_trained_from(stored: DataFrame, prepared: Prepared, clients: int, seed: int = 42, local_epochs: int = 1) -> DataFrame:
    """Train every client of a prepared dataset from one model's values (side, idx, bias, factors)."""
    known = stored.where("side = 'item'").select(F.size("factors").alias("k")).first()
    mean = stored.where("side = 'global'").select("bias").first()
    if known is None or mean is None:
        raise ValueError("the stored model has no global or item rows")
    settings = {0: BT.Settings(1, clients, known["k"], seed=seed, local_epochs=local_epochs)}
    rows = cut(client_rows(prepared, settings, "train"))
    # Items start alike on every client and on the server; a user starts on the client that holds it.
    everywhere = F.explode(F.array(*map(F.lit, (BT.SERVER, *range(clients))))).alias("client")
    start = stored.where("side = 'item'").select("*", everywhere).unionByName(
        stored.where("side = 'user'").join(rows.select("client", F.col("user_idx").alias("idx")).distinct(), "idx"))
    trained = next(BT.train_models(rows, settings, start.withColumn("model", F.lit(0)), {0: mean["bias"]}))
    losses = client_losses(rows.sparkSession, trained)
    return trained.parameters(clients=True).join(F.broadcast(losses), "client").select(
        F.col("client").alias("client_id"), "side", "idx", "bias", "factors", "loss", "num_examples")


def client_losses(spark: SparkSession, trained: BT.Trained) -> DataFrame:
    """(client, loss, num_examples), one row per client of a single trained model."""
    return spark.createDataFrame([(c, e, n) for (_, c), (e, n) in trained.client_losses.items()], "client int, loss double, num_examples long")


def federated_training(spark: SparkSession, tables_dir: str, clients: int = DEFAULT_FED_CLIENTS,
                       rounds: int = DEFAULT_ROUNDS, fraction: float = 1.0, local_epochs: int = 1,
                       n_factors: int = MD.DEFAULT_FACTORS, reg: float = MD.REGULARIZATION, seed: int = 42,
                       k: int = 20, model_dir: str | None = None, experiment_id: str = "federated",
                       learning_rate: float = MD.LEARNING_RATE, batch_size: int = 1024) -> DataFrame:
    """Federated rounds over the client shards; the server model is written after every round."""
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    settings = {0: BT.Settings(rounds, clients, n_factors, learning_rate, reg, batch_size, seed, fraction, local_epochs)}
    out, history = model_dir or work_path(spark, "federated-model"), []
    for step in train_and_score(prepared, settings):
        round_ = step.trained.step
        write_model(whole_model(step.parameters, 0, prepared, n_factors), os.path.join(out, f"round={round_}"), experiment_id, round_)
        history.append((round_, len(step.trained.chosen[0]), *(step.scores[0][c] for c in ("test_rmse", "test_mae", "client_rmse"))))
    return spark.createDataFrame(history, "round int, n_clients int, test_rmse double, test_mae double, client_rmse double")


def approaches_compared(spark: SparkSession, tables_dir: str, clients: Iterable[int] = CLIENTS_COMPARED, epochs: int = TR.DEFAULT_EPOCHS,
                        rounds: int = DEFAULT_ROUNDS, n_factors: int = MD.DEFAULT_FACTORS, reg: float = MD.REGULARIZATION,
                        seed: int = 42, k: int = 20) -> DataFrame:
    """What federated training costs in accuracy: one centralized model and one federated model per number of clients.

    All are trained on one split in the same jobs and scored alike on every test
    row, with user values refitted on the train rows.  ``gap_pct`` is the relative
    distance from the centralized error; predicting the train mean is the floor.
    """
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    settings = {0: BT.Settings(epochs, 1, n_factors, regularization=reg, seed=seed)} | {
        n: BT.Settings(rounds, n, n_factors, regularization=reg, seed=seed) for n in sorted(set(clients))}
    if any(n < 2 for n in list(settings)[1:]):
        raise ValueError("a federated model needs two clients or more")
    ends = []
    for trained in BT.train_models(client_rows(prepared, settings, "train"), settings):
        done = [m for m in trained.means if settings[m].steps == trained.step]
        if done:
            ends.append(cut(trained.parameters().where(F.col("model").isin(done))))
    parameters = reduce(DataFrame.unionByName, ends)
    train, test = _split(prepared, "train"), _split(prepared, "test")
    errors = _by_model(BT.refitted_errors(parameters, BT.for_models(train, list(settings)), BT.for_models(test, list(settings)), n_factors))
    away = F.col("rating") - F.col("mean")
    floor = test.crossJoin(F.broadcast(train.agg(F.avg("rating").alias("mean")))).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(away * away)).alias("rmse"), F.avg(F.abs(away)).alias("mae")).first()
    best = errors[0]["rmse"]
    rows = [("train_mean", None, floor), ("centralized", None, errors[0]), *(("federated", n, errors[n]) for n in list(settings)[1:])]
    return spark.createDataFrame(
        [(name, n, e["n"], e["rmse"], e["mae"], 100 * (e["rmse"] - best) / best) for name, n, e in rows],
        "approach string, n_clients int, n long, test_rmse double, test_mae double, gap_pct double")


def recommended_books(spark: SparkSession, tables_dir: str, n: int = 10, epochs: int = TR.DEFAULT_EPOCHS, seed: int = 42,
                      k: int = 20) -> DataFrame:
    """Per reader of the training set, the ``n`` unrated books that a newly trained model expects them to like best."""
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    data = prepared.dataset
    model = cut(TR.train_centralized(_split(prepared, "train"), _split(prepared, "validation"), data.n_users, data.n_items,
                                     epochs=epochs, seed=seed).model)
    best = recommend(model, data.ratings, data.items.select("item_idx", "book_id"), n)
    return best.join(data.users.select("user_idx", "user_id"), "user_idx").select("user_id", "rank", "book_id", "predicted")


def tuned_model(spark: SparkSession, tables_dir: str, settings: Iterable[tuple[int, float]] = SETTINGS_TRIED,
                epochs: int = TR.DEFAULT_EPOCHS, seed: int = 42, k: int = 20, model_dir: str | None = None) -> DataFrame:
    """Train a model per (n_factors, regularization), choose by validation error and test only the chosen one.

    The chosen model is written as parameter rows.  Ties go to fewer factors, then to more regularization.
    """
    settings = sorted(set(settings), key=lambda s: (s[0], -s[1]))
    for n_factors, reg in settings:
        if not (MD.FACTOR_RANGE[0] <= n_factors <= MD.FACTOR_RANGE[1] and 0 <= reg <= 1):
            raise ValueError(f"setting out of bounds: {n_factors} factors, regularization {reg}")
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    models = {i: BT.Settings(epochs, 1, n_factors, regularization=reg, seed=seed) for i, (n_factors, reg) in enumerate(settings)}
    for last in train_and_score(prepared, models, every_step=False):
        scores = last.scores
    best = min(models, key=lambda i: scores[i]["val_rmse"])
    model = cut(whole_model(last.parameters, best, prepared, models[best].n_factors))
    write_model(model, model_dir or work_path(spark, "tuned-model"))
    test = MD.error_metrics(MD.predict(_split(prepared, "test"), model)).first()
    return spark.createDataFrame(
        [(*setting, scores[i]["val_rmse"], scores[i]["val_mae"], i == best,
          *((float(test["rmse"]), float(test["mae"])) if i == best else (None, None)))
         for i, setting in enumerate(settings)],
        "n_factors int, regularization double, val_rmse double, val_mae double, chosen boolean, test_rmse double, test_mae double")


def backtested_model(spark: SparkSession, tables_dir: str, cuts: Iterable[str] = BACKTEST_CUTS, epochs: int = TR.DEFAULT_EPOCHS,
                     n_factors: int = MD.DEFAULT_FACTORS, reg: float = MD.REGULARIZATION, seed: int = 42, k: int = 20) -> DataFrame:
    """Per cut date: a model of the ratings known by then, scored on the new ratings until the next cut.

    ``mean_rmse`` is the error of always predicting the mean training rating.
    Models are numbered and trained one by one, so later ratings can't influence an earlier cut.
    """
    parsed, cuts, out = P.parsed_ratings(tables.interactions(spark, tables_dir), "date_added", "date_updated"), sorted(set(cuts)), []
    for since, until in zip(cuts, [*cuts[1:], None]):
        core = P.k_core(P.usable_ratings(snapshot(parsed, since)), k, written=True)
        users, items = (cut(P.id_dictionary(core.ratings, *names)) for names in (("user_id", "user_idx"), ("book_id", "item_idx")))
        numbered = lambda rows: rows.join(users, "user_id").join(items, "book_id").select(
            F.lit(0).alias("model"), F.lit(0).alias("client"), "user_idx", "item_idx", "rating")
        train = cut(numbered(core.ratings))
        test, n = cut_counted(numbered(P.usable_ratings(snapshot(parsed, until, since))).join(train, ["user_idx", "item_idx"], "left_anti"))
        errors = (None, None, None)
        if n:
            for trained in BT.train_models(train, {0: BT.Settings(epochs, 1, n_factors, regularization=reg, seed=seed)}):
                parameters = trained.parameters()
            scored = BT.model_errors(parameters, test).first()
            mean = train.agg(F.avg("rating")).first()[0]
            errors = (test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0], scored["rmse"], scored["mae"])
        out.append((since, core.rows, n, *errors))
        discard(core.ratings, users, items, train, test)
    discard(parsed)
    return spark.createDataFrame(out, "cut string, n_train long, n_test long, mean_rmse double, test_rmse double, test_mae double").withColumn(
        "cut", F.col("cut").cast("timestamp_ntz"))


def chunks_by_rating(train: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """(user_idx, client): users by their mean rating, cut into consecutive chunks of the given sizes."""
    ranked = global_rank(train.groupBy("user_idx").agg(F.avg("rating").alias("mean")), ["mean", "user_idx"], "place")
    ends = list(accumulate(sizes))
    return ranked.select("user_idx", sum((F.col("place") >= end).cast("int") for end in ends[:-1]) + F.lit(0) if ends[:-1]
                         else F.lit(0)).toDF("user_idx", "client")


def client_skew_compared(spark: SparkSession, tables_dir: str, clients: int = DEFAULT_FED_CLIENTS, rounds: int = DEFAULT_ROUNDS,
                         n_factors: int = MD.DEFAULT_FACTORS, reg: float = MD.REGULARIZATION, seed: int = 42, k: int = 20) -> DataFrame:
    """Federated training on a random mix of readers and on clients of alike raters: the error of each client and of all.

    Both models are trained in the same jobs with equal settings; only the users per client differ.
    """
    prepared = prepare_from_tables(spark, tables_dir, k, seed)
    train, test = cut(_split(prepared, "train")), _split(prepared, "test")
    mixed = shards_for(prepared, clients, seed).assignment.select("user_idx", F.col("client_id").cast("int").alias("client"))
    mixed = cut(mixed.join(train.select("user_idx").distinct(), "user_idx", "left_semi"))
    sizes = {r["client"]: r["count"] for r in mixed.groupBy("client").count().collect()}  # one row per client
    alike = chunks_by_rating(train, [sizes.get(c, 0) for c in range(clients)])
    owners = cut(mixed.select(F.lit(0).alias("model"), "client", "user_idx").unionByName(
        alike.select(F.lit(1).alias("model"), "client", "user_idx")))
    rows = cut(train.join(owners, "user_idx"))
    settings = {m: BT.Settings(rounds, clients, n_factors, regularization=reg, seed=seed) for m in (0, 1)}
    for trained in BT.train_models(rows, settings):
        last = trained
    parameters, held_out = cut(last.parameters()), cut(test.join(owners, "user_idx"))
    per_client, overall = (BT.refitted_errors(parameters, rows, held_out, n_factors, keys=keys) for keys in (["model", "client"], ["model"]))
    count = lambda *keys: rows.groupBy(*keys).agg(F.count_distinct("user_idx").alias("n_users"), F.avg("rating").alias("train_mean"))
    report = count("model", "client").join(per_client, ["model", "client"], "left").unionByName(
        count("model").join(overall, "model", "left").withColumn("client", F.lit(None).cast("int")))
    return report.select(F.when(F.col("model") == 0, "random").otherwise("by_rating").alias("sharding"), F.col("client").alias("client_id"),
                         "n_users", "train_mean", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.col("rmse").alias("test_rmse"))
