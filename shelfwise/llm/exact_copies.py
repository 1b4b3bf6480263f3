"""Exact duplicates through an extendible-hash index on shared files, with DataFrame functions only.

A text's key is a 64-bit hash.  A directory maps the first bits of the keys to
buckets; it starts with one bucket and doubles while a bucket that can still be
split holds more rows than its capacity.  Every row is placed by the directory,
and copies are looked for within its bucket only.  They are combined in the
tasks that read them, so a text that fills a third of the table counts as one
entry per task.  The buckets lie in the shared folder as one table in key order,
each read and written by the task that owns its range.  Where several rows of a
bucket share a key, their texts are compared byte by byte; different texts with
one key form a chain.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import cut

MAX_DEPTH = 16
HOT_SHARE = 10_000  # at most this many texts can each fill more than one part in HOT_SHARE of the rows


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character; NULL becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_buckets(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """The directory for entry counts by ``max_depth``-bit key prefix: (bucket depth, bucket prefix) per directory cell.

    A bucket over capacity splits on its next bit; the directory's own depth is
    that of its deepest bucket, stored here at ``max_depth`` for direct lookup.
    """
    level = [counts.get(i, 0) for i in range(1 << max_depth)]
    sums = [level]
    while len(sums[-1]) > 1:
        last = sums[-1]
        sums.append([last[i] + last[i + 1] for i in range(0, len(last), 2)])
    sums.reverse()  # sums[d][p]: entries below prefix p of d bits
    cells: list[tuple[int, int]] = []
    open_buckets = [(0, 0)]
    while open_buckets:
        depth, prefix = open_buckets.pop()
        if depth < max_depth and sums[depth][prefix] > capacity:
            open_buckets += [(depth + 1, 2 * prefix + 1), (depth + 1, 2 * prefix)]
        else:
            cells += [(depth, prefix)] * (1 << (max_depth - depth))
    return cells


def _cell(key: str) -> Column:
    return F.shiftrightunsigned(F.col(key), 64 - MAX_DEPTH).cast("int")


def _directory(prints: DataFrame, capacity: int) -> DataFrame:
    """(cell, depth, bucket) for every key prefix of MAX_DEPTH bits."""
    # At most 2**MAX_DEPTH counts reach the driver, however many texts there are.
    counts = {r["cell"]: r["n"] for r in prints.groupBy(_cell("key").alias("cell")).agg(F.count(F.lit(1)).alias("n")).collect()}
    return prints.sparkSession.createDataFrame(
        [(cell, depth, prefix << (MAX_DEPTH - depth)) for cell, (depth, prefix) in enumerate(split_buckets(counts, capacity))],
        "cell int, depth int, bucket int")


def copy_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1_000_000,
               key: Callable[[Column], Column] = F.xxhash64) -> tuple[DataFrame, DataFrame]:
    """Index all texts; returns the documents' fingerprints and the index.

    Fingerprints: id, row (a number of its own), bucket, key, text_sha256.
    Index: one row per different text: bucket, depth, key, text_sha256, keep (id
    and row of the document that stays), group_size.  Both come from the shared folder.
    """
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("norm"),
                        F.monotonically_increasing_id().alias("row")).withColumn("key", key(F.col("norm")))
    prints = cut(texts.select("id", "row", "key", F.sha2("norm", 256).alias("text_sha256")))
    directory = F.broadcast(_directory(prints, capacity))  # 2**MAX_DEPTH rows

    def place(rows: DataFrame) -> DataFrame:
        return rows.withColumn("cell", _cell("key")).join(directory, "cell").drop("cell")

    prints = place(prints)
    size, keep = F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("keep")
    found = cut(prints.groupBy("bucket", "depth", "key").agg(size, keep, F.max("text_sha256").alias("text_sha256")))
    shared = found.where("group_size > 1").select("bucket", "key")
    # Grouping by the text itself compares whole texts; equal ones combine before the shuffle.  Row numbers are taken
    # from the fingerprints, since a second reading may number rows otherwise.
    chained = (place(texts.drop("row")).join(shared, ["bucket", "key"], "left_semi").groupBy("bucket", "depth", "key", "norm").agg(size)
               .select("bucket", "depth", "key", "group_size", F.sha2("norm", 256).alias("text_sha256")))
    last = prints.groupBy("bucket", "key", "text_sha256").agg(keep)
    chained = chained.join(last, ["bucket", "key", "text_sha256"])
    index = found.where("group_size = 1").unionByName(chained)
    return prints, cut(index.repartitionByRange("bucket", "key", "text_sha256").sortWithinPartitions("bucket", "key", "text_sha256"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **index_options) -> DataFrame:
    """One row per document: which copy stays (the largest id), the group's size and the text's digest.

    Texts are equal when identical after lower-casing A-Z; NULL equals the empty
    text.  Exactly one row of a group is kept, also where rows are repeated
    whole; a row without an id only if no row of its group has one.
    """
    prints, index = copy_index(docs, id_col, text_col, **index_options)
    place = ["bucket", "key", "text_sha256"]
    entries = index.select(*place, "keep", "group_size")
    most = index.agg(F.sum("group_size").alias("n")).first()["n"] or 0
    hot = F.col("group_size") > most / HOT_SHARE
    # Texts with very many copies are looked up where their rows lie: there are fewer than HOT_SHARE of them.
    many = F.broadcast(entries.where(hot))
    rows = prints.join(many, place).unionByName(prints.join(many, place, "left_anti").join(entries.where(~hot), place))
    return rows.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
                       (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
