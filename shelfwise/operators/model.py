"""Biased matrix-factorization models held as tables.

A model is one DataFrame ``(side, idx, bias, factors)``: one 'global' row
(bias = global mean mu, empty factors), one 'user' row per user index and one
'item' row per item index.  The prediction for (u, i) is
``mu + b_u + b_i + p_u . q_i``, not clipped to the rating scale.  No model is
ever gathered on the driver: predictions are joins, gradients are grouped sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ordering import seeded_hash, standard_normal

DEFAULT_FACTORS = 20
FACTOR_RANGE = (1, 200)
INIT_STD = 0.01
LEARNING_RATE = 0.02
REGULARIZATION = 0.003
ADAM_BETA1, ADAM_BETA2, ADAM_EPS = 0.9, 0.999, 1e-8


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def first_factors(seed: int | Column, k: Column) -> Column:
    """``k`` factors from N(0, 0.01^2) by a hash of the seed, ``side``, ``idx`` and the factor's number.

    Fewer factors are the first ones of more.
    """
    hashes = F.transform(F.sequence(F.lit(0), k - 1), lambda j: seeded_hash(seed, "init", F.col("side"), F.col("idx"), j))
    return F.transform(hashes, lambda h: F.lit(INIT_STD) * standard_normal(h))


def init_model(train: DataFrame, n_users: int, n_items: int, n_factors: int = DEFAULT_FACTORS,
               seed: int = 42) -> DataFrame:
    """Fresh model: factors from N(0, 0.01^2) by seeded hash, zero biases, mu = mean train rating."""
    if not FACTOR_RANGE[0] <= n_factors <= FACTOR_RANGE[1]:
        raise ValueError(f"n_factors must be in {FACTOR_RANGE}")
    spark = train.sparkSession
    mu = train.agg(F.avg("rating").alias("bias")).select(
        F.lit("global").alias("side"), F.lit(0).cast("long").alias("idx"), "bias",
        F.array().cast("array<double>").alias("factors"))

    def side_rows(side: str, n: int) -> DataFrame:
        ids = spark.range(n).select(F.lit(side).alias("side"), F.col("id").alias("idx"))
        return ids.select("side", "idx", F.lit(0.0).alias("bias"), first_factors(seed, F.lit(n_factors)).alias("factors"))

    return mu.unionByName(side_rows("user", n_users)).unionByName(side_rows("item", n_items))


def sides(model: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(mu one-row frame, user params, item params) with prefixed column names."""
    mu = model.where(F.col("side") == "global").select(F.col("bias").alias("mu")).limit(1)
    users = model.where(F.col("side") == "user").select(
        F.col("idx").alias("user_idx"), F.col("bias").alias("b_u"), F.col("factors").alias("p_u"))
    items = model.where(F.col("side") == "item").select(
        F.col("idx").alias("item_idx"), F.col("bias").alias("b_i"), F.col("factors").alias("q_i"))
    return mu, users, items


def with_params(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Rows joined to their user's and item's parameters and mu; rows without both, or with unequal lengths, go."""
    mu, users, items = sides(model)
    # mu is a single row
    j = rows.join(users, "user_idx").join(items, "item_idx").crossJoin(F.broadcast(mu))
    return j.where(F.size("p_u") == F.size("q_i"))


def prediction() -> Column:
    return F.col("mu") + F.col("b_u") + F.col("b_i") + dot(F.col("p_u"), F.col("q_i"))


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """(user_idx, item_idx, rating, prediction) for rows whose user and item have parameters."""
    return with_params(rows, model).select(
        F.col("user_idx").cast("long"), F.col("item_idx").cast("long"), F.col("rating").cast("double"),
        prediction().alias("prediction"))


def error_metrics(predictions: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """n, mse, rmse, mae of e = prediction - rating; empty or non-finite input is an error.

    The result has one row (or one per group), so it is computed, checked and
    returned as a small frame.
    """
    spark = predictions.sparkSession
    e = F.col("prediction") - F.col("rating")
    keys = group_by or []
    finite = ~F.isnan(e) & (F.abs(e) < F.lit(float("inf")))
    agg = predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.count_if(~finite | e.isNull()).alias("__bad"))
    rows = agg.collect()  # one row per group
    if not rows or sum(r["n"] for r in rows) == 0:
        raise ValueError("no predictions to score")
    if any(r["__bad"] for r in rows):
        raise ValueError("predictions or ratings are not finite")
    key_schema = ", ".join(f"{k} {predictions.schema[k].dataType.simpleString()}" for k in keys)
    schema = (key_schema + ", " if key_schema else "") + "n long, mse double, rmse double, mae double"
    data = [tuple(r[k] for k in keys) + (int(r["n"]), float(r["mse"]), float(r["mse"]) ** 0.5, float(r["mae"]))
            for r in rows]
    return spark.createDataFrame(data, schema)


def sum_vectors(df: DataFrame, keys: list[str], vec: Column, scale: Column) -> DataFrame:
    """Per key, the element-wise sum of ``scale * vec``: (keys..., sums array ordered by position).

    Elements are exploded to (key, position) cells so the sums combine on the
    map side; one hot key never lands whole in one task.
    """
    cells = df.select(*keys, scale.alias("__s"), F.posexplode(vec).alias("__pos", "__x"))
    summed = cells.groupBy(*keys, "__pos").agg(F.sum(F.col("__s") * F.col("__x")).alias("__v"))
    return summed.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("__pos", "__v"))), lambda s: s["__v"]).alias("sums"))


def adam_step(model: DataFrame, batch: DataFrame, lr: float = LEARNING_RATE, decay: float = REGULARIZATION) -> DataFrame:
    """One Adam step on batch MSE plus decay on every parameter; the result is the next step's ``model``.

    g = (2/B) sum(e * x) + decay * theta.  Besides side, idx, bias and factors, a
    row carries ``steps`` and both moments (``first`` and ``second``, the bias's
    before the factors').  A model without them starts from zero moments.
    Parameters without batch rows move by decay and momentum alone.
    """
    j = with_params(batch.select("user_idx", "item_idx", "rating"), model).withColumn(
        "__e", prediction() - F.col("rating"))
    b = j.agg(F.count(F.lit(1)).alias("B"), F.sum("__e").alias("__mu_sum"))
    one = F.array(F.lit(1.0))
    sums = (sum_vectors(j.select(F.col("user_idx").alias("idx"), "__e", F.concat(one, F.col("q_i")).alias("__x")), ["idx"], F.col("__x"), F.col("__e"))
            .withColumn("side", F.lit("user"))
            .unionByName(sum_vectors(j.select(F.col("item_idx").alias("idx"), "__e", F.concat(one, F.col("p_u")).alias("__x")), ["idx"],
                                     F.col("__x"), F.col("__e")).withColumn("side", F.lit("item")))
            .unionByName(b.select(F.lit(0).cast("long").alias("idx"), F.array("__mu_sum").alias("sums"), F.lit("global").alias("side"))))
    # b is a single row
    rows = model.join(sums, ["side", "idx"], "left").crossJoin(F.broadcast(b.select("B"))).withColumn(
        "theta", F.concat(F.array("bias"), F.col("factors")))
    zeros = F.array_repeat(F.lit(0.0), F.size("theta"))
    if "steps" not in model.columns:
        rows = rows.withColumns({"steps": F.lit(0).cast("long"), "first": zeros, "second": zeros})
    scale = F.try_divide(F.lit(2.0), F.col("B"))
    gradient = F.zip_with("theta", F.coalesce("sums", zeros), lambda t, s: F.coalesce(s * scale, F.lit(0.0)) + F.lit(decay) * t)
    rows = rows.withColumn("gradient", gradient)
    blend = lambda old, new, beta: F.zip_with(old, new, lambda m, g: beta * m + (1 - beta) * g)
    rows = rows.withColumns({"steps": F.col("steps") + 1, "first": blend("first", "gradient", ADAM_BETA1),
                             "second": blend("second", F.transform("gradient", lambda g: g * g), ADAM_BETA2)})
    unbiased = lambda moment, beta: moment / (1 - F.pow(F.lit(beta), F.col("steps")))
    move = F.zip_with("first", "second", lambda m, v: lr * unbiased(m, ADAM_BETA1) / (F.sqrt(unbiased(v, ADAM_BETA2)) + ADAM_EPS))
    new = F.zip_with("theta", move, lambda t, d: t - d)
    return rows.withColumn("theta", new).select(
        "side", "idx", F.col("theta")[0].alias("bias"), F.slice("theta", 2, F.size("theta") - 1).alias("factors"), "steps", "first", "second")


def gradient_step(model: DataFrame, batch: DataFrame, lr: float = LEARNING_RATE, decay: float = REGULARIZATION) -> DataFrame:
    """The model (side, idx, bias, factors) after one Adam step from zero moments."""
    return adam_step(model.select("side", "idx", "bias", "factors"), batch, lr, decay).select("side", "idx", "bias", "factors")


def model_from_parameters(parameters: DataFrame, experiment_id: str, round_: int) -> DataFrame:
    """The server model (client_id NULL) of one run and round as a model table.

    Where a parameter was stored more than once, the row with the largest bias
    (then factors) counts.
    """
    rows = parameters.where(
        (F.col("experiment_id") == F.lit(experiment_id)) & (F.col("round") == F.lit(round_)) & F.col("client_id").isNull())
    return rows.groupBy("side", "idx").agg(F.max(F.struct("bias", "factors")).alias("r")).select("side", "idx", "r.bias", "r.factors")


def regularization_norm(model: DataFrame) -> Column:
    """Aggregate: squared norm of every parameter (biases, mu and factors)."""
    return F.sum(F.col("bias") * F.col("bias") + dot(F.col("factors"), F.col("factors")))
