"""Exact top-k search by inner product with cover trees over queries and data.

Vectors near each other form blocks, each with a centre and a covering radius.
Inside its task a block becomes a cover tree: every node covers its points within
a radius that shrinks from level to level.  A query group and a data node are
searched together; the Cauchy-Schwarz inequality bounds every score between them
by their centres and radii, and the pair is left out when that bound is below the
worst k-th score in the group.  A first pass over each group's nearest block gives
the groups good k-th scores before they meet the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.ordering import global_rank
from shelfwise.session import cut, ship_library

LEAF = 64


class Node(NamedTuple):
    rows: np.ndarray  # positions of the points below it
    centre: np.ndarray
    radius: float
    children: list


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A node over ``points[rows]``; its children cover their points within half its radius, or hold few points."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own.mean(0)
    away = np.sqrt(((own - centre) ** 2).sum(1))
    radius = float(away.max(initial=0.0))
    if len(rows) <= LEAF or radius == 0:
        return Node(rows, centre, radius, [])
    # Farthest points become centres until all are covered or the parts would be smaller than leaves.
    nearest, part = away, np.zeros(len(rows), np.int64)
    near = np.full(len(rows), np.inf)
    for c in range(max(2, len(rows) // LEAF)):
        pick = int((nearest if c == 0 else near).argmax())
        if c and near[pick] <= radius / 2:
            break
        distance = np.sqrt(((own - own[pick]) ** 2).sum(1))
        closer = distance < near
        near[closer], part[closer] = distance[closer], c
    groups = [rows[part == c] for c in np.unique(part)]
    if len(groups) == 1:
        return Node(rows, centre, radius, [])
    return Node(rows, centre, radius, [cover_tree(points, g) for g in groups])


def _merge(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores per row, ties to smaller ids."""
    scores = np.concatenate([best[0], scores], 1)
    ids = np.concatenate([best[1], np.broadcast_to(ids, (len(scores), len(ids)))], 1)
    order = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Dual-tree search: scores and ids of each query's best k in ``data``, except itself.

    ``floor`` holds scores known to be reached k times already; lower ones may be
    missing.  Places without a hit have the score -inf.
    """
    best = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    todo = [(cover_tree(queries), cover_tree(data))]
    while todo:
        q, d = todo.pop()
        worst = np.maximum(best[0][q.rows, -1], floor[q.rows]).min()
        bound = (q.centre @ d.centre + np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius + q.radius * d.radius)
        if bound * (1 + 1e-9) + 1e-6 < worst:
            continue
        if d.children and (not q.children or d.radius >= q.radius):
            parts = sorted(d.children, key=lambda c: float(q.centre @ c.centre))  # the best part is searched first
            todo += [(q, part) for part in parts]
        elif q.children:
            todo += [(part, d) for part in q.children]
        else:
            scores = queries[q.rows] @ data[d.rows].T
            scores[query_ids[q.rows][:, None] == ids[d.rows][None, :]] = -np.inf
            merged = _merge((best[0][q.rows], best[1][q.rows]), scores, ids[d.rows], k)
            best[0][q.rows], best[1][q.rows] = merged
    return best


def _block_rows(rows: DataFrame, centres: np.ndarray, rows_per_block: int, kind: str) -> DataFrame:
    """Gather vectors near one centre into blocks: block, ids, vectors (packed doubles)."""
    shared = rows.sparkSession.sparkContext.broadcast(centres)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (shared.value ** 2).sum(1)
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            cell = (held - 2 * vectors @ shared.value.T).argmin(1)
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cell, pa.int64()), packed], ["id", "cell", "packed"])

    placed = cut(rows.mapInArrow(nearest, "id long, cell long, packed binary"))
    sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    # A cell with many vectors, copies among them, is dealt out over as many blocks as it fills.
    return (placed.join(F.broadcast(sizes), "cell")
            .withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / rows_per_block)))
            .groupBy("cell", "part").agg(F.collect_list(F.struct("id", "packed")).alias("rows"))
            .select(F.xxhash64(F.lit(kind), "cell", "part").alias("block"), "cell", F.col("rows.id").alias("ids"),
                    F.array_join(F.transform("rows.packed", F.hex), "").alias("hexed"))
            .select("block", "cell", "ids", F.unhex("hexed").alias("vectors")))


def _matrix(packed: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.float64).reshape(n, -1)


def top_k(queries: DataFrame, data: DataFrame, k: int = 10, rows_per_block: int = 4096, cells: int = 64, sample: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): each query's k highest inner products, ties to smaller ids.

    Both frames have ``id`` (long) and ``vector`` (array of doubles of one
    length, all finite); a row with the query's own id is no hit for it.  The
    cells' centres come from at most ``sample`` vectors; which ones changes the
    speed, not the result.
    """
    spark = data.sparkSession
    ship_library(spark)
    some = [r["vector"] for r in data.orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    if not some:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    points = np.array(some, float)
    chosen, near = [0], ((points - points[0]) ** 2).sum(1)
    while len(chosen) < cells and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, ((points - points[chosen[-1]]) ** 2).sum(1))
    centres = points[chosen]
    blocks = cut(_block_rows(data, centres, rows_per_block, "data"))
    groups = cut(_block_rows(queries, centres[:8], 512, "query").select(
        F.col("block").alias("group"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))

    def shape(batches: Iterator[pa.RecordBatch], name: str, ids: str, vectors: str) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for n, v in zip(batch[ids], batch[vectors]):
                m = _matrix(v, len(n))
                rows.append((m.mean(0).tobytes(), float(np.sqrt(((m - m.mean(0)) ** 2).sum(1)).max())))
            yield pa.RecordBatch.from_arrays([batch[name], pa.array([c for c, _ in rows], pa.binary()), pa.array([r for _, r in rows], pa.float64())],
                                             [name, "centre", "radius"])

    # One centre per 512 queries at most reaches the tasks, where data blocks choose the groups to meet.
    balls = groups.mapInArrow(lambda b: shape(b, "group", "query_ids", "queries"), "group long, centre binary, radius double").collect()
    names = np.array([b["group"] for b in balls], np.int64)
    middles = np.array([np.frombuffer(b["centre"], float) for b in balls]).reshape(len(balls), -1)
    radii = np.array([b["radius"] for b in balls])

    def bounds(floors: np.ndarray):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in shape(batches, "block", "ids", "vectors"):
                for block, centre, radius in zip(*(c.to_pylist() for c in batch.columns)):
                    c = np.frombuffer(centre, float)
                    most = middles @ c + np.linalg.norm(middles, axis=1) * radius + np.linalg.norm(c) * radii + radii * radius
                    keep = most * (1 + 1e-9) + 1e-6 >= floors
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(keep.sum(), block)), pa.array(names[keep]), pa.array((middles @ c)[keep])],
                                                     ["block", "group", "middle"])
        return choose

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, q, ids, v, floor in zip(*(batch[c] for c in ("query_ids", "queries", "ids", "vectors", "floor"))):
                query_ids, ids = query_ids.values.to_numpy(), ids.values.to_numpy()
                scores, found = search(_matrix(q, len(query_ids)), query_ids, np.full(len(query_ids), floor.as_py()), _matrix(v, len(ids)), ids, k)
                there = scores > -np.inf
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, there.sum(1))), pa.array(found[there]), pa.array(scores[there])],
                                                 ["query_id", "id", "score"])

    def met(pairs: DataFrame) -> DataFrame:
        return pairs.join(groups, "group").join(blocks, "block").mapInArrow(hits, "query_id long, id long, score double")

    pair_type = "block long, group long, middle double"
    every = blocks.select("block", "ids", "vectors").mapInArrow(bounds(np.full(len(names), -np.inf)), pair_type)
    first = every.groupBy("group").agg(F.max(F.struct("middle", "block"))["block"].alias("block")).withColumn("floor", F.lit(-np.inf))
    first = cut(first)
    opening = cut(met(first))
    reached = opening.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(F.lit(-np.inf)).alias("kth"))
    worst = (groups.select("group", F.explode("query_ids").alias("query_id")).join(reached, "query_id", "left")
             .groupBy("group").agg(F.min(F.coalesce("kth", F.lit(-np.inf))).alias("floor")))
    floors = {r["group"]: r["floor"] for r in worst.collect()}
    rest = blocks.select("block", "ids", "vectors").mapInArrow(bounds(np.array([floors[g] for g in names.tolist()])), pair_type)
    rest = rest.join(first.select("group", "block"), ["group", "block"], "left_anti").join(F.broadcast(worst), "group")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (opening.unionByName(met(rest)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_rows(vectors: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has vec_id and x (whole numbers).  Rows are told apart by a number
    of their own, so rows that share a vec_id find each other, and a row without
    one can be found but never asks.  Vectors of another length than most (the
    shorter one of a tie) take no part.
    """
    usual = vectors.agg(F.mode(F.size("x"), True).alias("usual"))  # one row
    numbered = global_rank(vectors.join(F.broadcast(usual), F.size("x") == F.col("usual")).select("vec_id", "x"), ["vec_id"], "id")
    data = numbered.select("id", F.transform("x", lambda v: v.cast("double")).alias("vector"))
    asked = numbered.where(F.col("vec_id") % every == 0).select("id", F.transform("x", lambda v: v.cast("double")).alias("vector"))
    names = numbered.select("id", "vec_id")
    return (top_k(asked, data, k).join(names, "id").withColumnRenamed("id", "found")
            .join(names.select(F.col("id").alias("query_id"), F.col("vec_id").alias("asked_id")), "query_id")
            .select(F.col("asked_id").alias("query_id"), "rank", "vec_id", F.col("score").cast("long").alias("score")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, by the integer inner product of floor(1024 * x)."""
    raw = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    whole = raw.where(F.col("x").isNotNull() & F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return nearest_rows(whole.select("vec_id", F.transform("x", lambda x: F.floor(x * 1024)).alias("x")))
