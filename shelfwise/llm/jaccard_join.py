"""Exact Jaccard similarity join over word shingles, as a join in the Jaccard metric space.

1 - Jaccard similarity is a metric.  Two texts of prose are at distance 1 from
each other and from nearly every pivot document, so pivot documents alone
cannot split a corpus.  The first pivots are therefore single shingles: a
document is nearer than 1 only to the shingles it holds.  Its region is that of
its rarest shingle, and documents near a region's border are copied to the
regions of their next rarest ones, just as many as the threshold asks for: two
documents within the threshold always share a region.

Inside a region the document with the fewest rare shingles is the next pivot.
Every document is compared exactly with the most promising pivot it meets; the
documents linked to one pivot are in one component and need no comparison among
themselves.  Regions whose members are still in different components join again,
each pair between components.  Bucket counts of the shingles, whose distance is
never above that of the sets, rule out most pairs before texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import textbytes
from shelfwise.llm.components import components
from shelfwise.session import cut, cut_counted, ship_library

_CELLS = 1 << 21
_PARTS = 64  # the cells travel in this many rows per task
_BUCKETS = 128
SMALL_ROWS = 2_000_000  # id lists up to this size (16 MB) are broadcast


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_CELLS - 1)).astype(np.int64)


def _least_overlap(n: int, percent: int) -> int:
    """The fewest shingles a set of n must share with any set it is linked to."""
    return -(-percent * n // 100)


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    values, at = textbytes.shingles(*textbytes.words(texts), words)
    return (values[s:e] for s, e in zip(at[:-1], at[1:]))


def shingle_load(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents' shingles fall into each of 2**21 cells, over the whole corpus.

    It shows which shingles are common.  The table has a fixed size, and its
    mistakes cost time only: any order of shingles gives the same links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CELLS, np.int32)
        for batch in textbytes.small_batches(batches, 0):
            values, _ = textbytes.shingles(*textbytes.words(batch.column("text")), words)
            total += np.bincount(_cells(values), minlength=_CELLS).astype(np.int32)
        parts = [p.tobytes() for p in total.reshape(_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CELLS // _PARTS, np.int64)
        for batch in batches:
            for part in batch.column("counts"):
                total += np.frombuffer(part.as_buffer(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)]) if rows else np.zeros(_CELLS, np.int64)


def _commonness(load: np.ndarray) -> np.ndarray:
    """Per cell 0 if its load is one that rare shingles reach by chance, else the twofold steps above that."""
    usual, high = np.percentile(load, (50, 84))
    return np.log2(np.maximum(1, (load - usual) / max(4, 4 * (high - usual)))).astype(np.int8)


def region_table(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, the shingles of its regions, how rare its shingles are, a bucket sketch."""
    steps = docs.sparkSession.sparkContext.broadcast(_commonness(shingle_load(docs, words)))

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.small_batches(batches, 1):
            rows = []
            for s in _sets(batch.column("text"), words):
                n = len(s)
                common = steps.value[_cells(s)]
                regions = s[np.argsort(common, kind="stable")[:n - _least_overlap(n, percent) + 1]] if n else s
                sketch = np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=_BUCKETS)
                rows.append((n, int(s.sum(dtype=np.uint64).view(np.int64)), int(textbytes.mix(s).sum(dtype=np.uint64).view(np.int64)),
                             regions.view(np.int64), int(1000 * (common == 0).mean()) if n else 0,
                             sketch.astype(np.uint8).tobytes() if sketch.max() < 256 else None))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                                 ["id", "n", "key1", "key2", "regions", "rare", "sketch"])

    return docs.mapInArrow(table, "id long, n long, key1 long, key2 long, regions array<long>, rare int, sketch binary")


def _possible(pairs: DataFrame, table: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that bucket counts don't prove to be too far apart, with the similarity they allow at most."""
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = np.ones(len(batch))
            both = np.flatnonzero(np.asarray(batch["sa"].is_valid()) & np.asarray(batch["sb"].is_valid()))
            x, y = (np.frombuffer(b"".join(batch[c].take(pa.array(both)).to_pylist()), np.uint8).reshape(-1, _BUCKETS) for c in ("sa", "sb"))
            shared = np.minimum(x, y).sum(1, dtype=np.int64)  # no more shingles than this are shared
            most[both] = shared / (x.sum(1, dtype=np.int64) + y.sum(1, dtype=np.int64) - shared)
            keep = 100 * most >= percent - 1e-6
            yield pa.RecordBatch.from_arrays([*batch.select(["a", "b"]).columns, pa.array(most)], ["a", "b", "most"]).filter(pa.array(keep))

    return cut(pairs.join(table.select(F.col("id").alias("a"), F.col("sketch").alias("sa")), "a")
               .join(table.select(F.col("id").alias("b"), F.col("sketch").alias("sb")), "b")
               .mapInArrow(bounded, "a long, b long, most double"))


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough, by exact comparison of their shingle sets."""
    ids, count = cut_counted(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    texts = cut(docs.join(F.broadcast(ids) if count <= SMALL_ROWS else ids, "id", "left_semi").dropDuplicates(["id"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.small_batches(batches, 2, 2 << 20):
            keep = []
            for x, y in zip(_sets(batch.column("ta"), words), _sets(batch.column("tb"), words)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return cut(pairs.select("a", "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("ta")), "a")
               .join(texts.select(F.col("id").alias("b"), F.col("text").alias("tb")), "b")
               .select("a", "b", "ta", "tb").mapInArrow(compare, "a long, b long"))


def _with_component(rows: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_in``: the component of an id, or the id itself where it has no link."""
    found = found.select(F.col("id").alias("__id"), "component")
    return (rows.join(found, F.col(column) == F.col("__id"), "left")
            .withColumn(f"{column}_in", F.coalesce("component", column)).drop("__id", "component"))


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per document: the smallest id reachable by links of at least ``percent`` % similarity.

    Words are separated by ASCII white space and compare after lower-casing
    A-Z.  A text with fewer than ``words`` words is one shingle; NULL, empty and
    blank texts have none and are linked with nothing.  Ids must be whole
    numbers and different; rows with a NULL id are linked with nothing and have no component.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    table = cut(region_table(docs, words, percent))
    classes = cut(table.where("n > 0 and id is not null").groupBy("n", "key1", "key2").agg(F.min("id").alias("first")))

    # One document stands for all with the same set.  A region's rows are some 30 bytes each, and its window can spill.
    members = (table.select("id", "n", "rare", "regions").join(classes.select(F.col("first").alias("id")), "id", "left_semi")
               .select("id", "n", "rare", "regions", F.posexplode("regions").alias("place", "region"))
               .select("region", "id", "n", "rare", (F.col("n") - F.col("place")).alias("left"),
                       F.get("regions", F.col("place") - 1).alias("before")))
    region = Window.partitionBy("region")
    members = cut(members.select("region", "id", "n", "left", "before", F.count(F.lit(1)).over(region).alias("size"),
                                 F.min(F.struct("rare", "id", "n", "left")).over(region).alias("best"))
                  .where("size > 1").select("region", "id", "n", "left", "before", "size", F.col("best.id").alias("pivot"),
                                            F.col("best.n").alias("pivot_n"), F.col("best.left").alias("pivot_left")))

    def can_meet(n: str, left: str, other_n: str, other_left: str) -> Column:
        """In the first region a linked pair shares, the shingles from there on suffice for its overlap."""
        return F.least(left, other_left) * (100 + percent) >= (F.col(n) + F.col(other_n)) * percent

    stars = _possible(members.where("id != pivot").where(can_meet("n", "left", "pivot_n", "pivot_left")).select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), table, percent)
    nearest = stars.groupBy("a").agg(F.max_by("b", F.struct("most", -F.col("b"))).alias("b"))
    links = _linked(nearest, docs, words, percent)
    found = cut(components(links))

    # Only members of different components still have to meet.  Two that come from the same region have met there.
    inner = _with_component(members.where("size > 2 and id != pivot").select("region", "id", "n", "left", "before"), found, "id")
    mixed = inner.groupBy("region").agg(F.min("id_in").alias("low"), F.max("id_in").alias("high")).where("low < high").select("region")
    inner = cut(inner.join(mixed, "region", "left_semi"))
    left, right = (inner.select("region", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "left", "before", "id_in"))) for side in "ab")
    rest = (left.join(right, "region").where("id_a < id_b and id_in_a != id_in_b")
            .where(can_meet("n_a", "left_a", "n_b", "left_b")).where("not (before_a <=> before_b) or before_a is null")
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    others = _with_component(_with_component(stars, found, "a"), found, "b").where("a_in != b_in").select("a", "b")
    others = cut(others.unionByName(_possible(rest, table, percent).select("a", "b")).distinct())
    found = components(links.unionByName(_linked(others, docs, words, percent)))
    named = classes.join(found, F.col("first") == F.col("id"), "left").select(
        "n", "key1", "key2", F.coalesce("component", "first").alias("component"))
    return (table.select("id", "n", "key1", "key2").join(named, ["n", "key1", "key2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents whose sets of four-word shingles are at least 85 % alike."""
    return jaccard_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
