"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut, cut_counted


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id each linked id can reach, for links with columns ``a`` and ``b``.

    Every round each id takes the smallest label around it and then its label's
    own label, so long chains shrink by half; labels are written between rounds.
    """
    links = cut(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("component"))
    changed = 1
    while changed:
        labels = cut(labels)
        near = (links.join(labels, links["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("low")))
        lower = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("old"), F.least("component", "low").alias("component"))
        lower = cut(lower)
        roots = lower.select(F.col("id").alias("root"), F.col("component").alias("above"))
        jumped = lower.join(roots, F.col("component") == F.col("root")).select("id", "old", F.col("above").alias("component"))
        moved, changed = cut_counted(jumped.where("component != old"))
        labels = jumped.select("id", "component")
    return labels
