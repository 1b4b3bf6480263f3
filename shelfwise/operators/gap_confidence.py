"""Whether federated and centralized past runs differ in test error beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratings import trim_space
from shelfwise.operators.histories import summary_type, text_number

Z_95 = 1.96

GAP_CONFIDENCE = r"""
WITH runs AS (
  SELECT DISTINCT * REPLACE (lower(regexp_replace(client_group, '^\s+|\s+$', '', 'g')) AS client_group) FROM run_summaries),
scored AS (
  SELECT client_group, experiment = 'centralized' AS c, try_cast(trim(test_rmse) AS DOUBLE) AS e FROM runs),
sides AS (
  SELECT client_group, count(*) FILTER (c) AS n_centralized, count(*) FILTER (NOT c) AS n_federated,
         avg(e) FILTER (c) AS mean_centralized, avg(e) FILTER (NOT c) AS mean_federated,
         sqrt(var_samp(e) FILTER (c) / count(*) FILTER (c) + var_samp(e) FILTER (NOT c) / count(*) FILTER (NOT c)) AS std_error
  FROM scored WHERE isfinite(e) GROUP BY GROUPING SETS ((client_group), ()))
SELECT client_group, n_centralized, n_federated, mean_centralized, mean_federated,
       mean_federated - mean_centralized AS gap, std_error,
       mean_federated - mean_centralized - 1.96 * std_error AS low,
       mean_federated - mean_centralized + 1.96 * std_error AS high,
       abs(mean_federated - mean_centralized) > 1.96 * std_error AS differs
FROM sides
"""


def gap_confidence(summaries: DataFrame) -> DataFrame:
    """Per client group, and once over all (NULL): both mean test errors, their gap and its 95 % range.

    Repeated summaries count once; runs without a finite test error are left
    out.  The range is NULL when either type has fewer than two runs.
    """
    runs = summaries.withColumn("client_group", F.lower(trim_space(F.col("client_group")))).distinct()
    error = text_number(F.col("test_rmse"))
    scored = runs.select("client_group", summary_type(F.col("experiment")).alias("type"), error.alias("error")).where(
        ~F.isnan("error") & (F.abs("error") < float("inf")))
    of = {t: F.when(F.col("type") == t, F.col("error")) for t in ("centralized", "federated")}
    sums = [f(of[t]).alias(f"{name}_{t}") for name, f in (("n", F.count), ("mean", F.avg), ("spread", F.var_samp)) for t in of]
    sides = scored.groupBy("client_group").agg(*sums).unionByName(
        scored.agg(*sums).withColumn("client_group", F.lit(None).cast("string")))
    gap = F.col("mean_federated") - F.col("mean_centralized")
    error = F.sqrt(F.try_divide("spread_centralized", "n_centralized") + F.try_divide("spread_federated", "n_federated"))
    return (sides.withColumn("gap", gap).withColumn("std_error", error)
            .select("client_group", "n_centralized", "n_federated", "mean_centralized", "mean_federated", "gap", "std_error",
                    (F.col("gap") - Z_95 * F.col("std_error")).alias("low"), (F.col("gap") + Z_95 * F.col("std_error")).alias("high"))
            .withColumn("differs", (F.col("low") > 0) | (F.col("high") < 0)))
