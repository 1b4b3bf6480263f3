"""Delete passages that a document shares, line for line, with an earlier document.

Two documents overlap when they share a run of lines of at least ``min_words``
words.  Such runs are found by hash: from every line the shortest run that is
long enough gets one hash, and each document is paired with the first document
that holds the hash, so pairs grow with the text and not with the square of a
group.  A shorter line pairs documents too if few documents of the whole corpus
hold it; stock lines on their own don't.  Each pair is aligned by patience diff
over its shared runs and rare lines: those that are unique on both sides and in
the same order anchor the alignment, which is then completed between them.  The
aligned blocks go from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwise.llm import textbytes
from shelfwise.session import cut, ship_library


def line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document and line: its hash, the hash of the shortest long-enough run from it (0: none), and that run's last line.

    ``short`` repeats the hash of lines that have words, but too few for a run (0: others).  These
    hashes are made odd and those of runs even, so one table can count both.
    """
    ship_library(docs.sparkSession)

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.small_batches(batches, 1):
            data, at = textbytes.batch_bytes(batch.column(1))
            ends = np.flatnonzero(data == 10)
            starts = np.concatenate([[0], ends + 1])[:-1]
            first = np.searchsorted(ends, at)  # lines before each text
            words = np.searchsorted(textbytes.spans_between(data, textbytes.BLANKS)[0], np.concatenate([starts, [len(data)]]))
            last = np.searchsorted(words, words[:-1] + min_words) - 1
            counts = np.diff(first)
            inside = (last < np.repeat(first[1:], counts)) & (np.diff(words) > 0)
            runs = np.zeros(len(starts), np.int64)
            runs[inside] = textbytes.span_hashes(data, starts[inside], ends[last[inside]]).view(np.int64) & ~1
            lines = textbytes.span_hashes(data, starts, ends).view(np.int64)
            size = np.diff(words)
            columns = [lines, runs, np.where(inside, last - np.repeat(first[:-1], counts), -1).astype(np.int32),
                       np.where((size > 0) & (size < min_words), lines | 1, 0)]
            offsets = pa.array(first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns)], ["id", "lines", "runs", "ends", "short"])

    schema = StructType([StructField("id", docs.schema[0].dataType),
                         *StructType.fromDDL("lines array<long>, runs array<long>, ends array<int>, short array<long>")])
    return docs.mapInArrow(table, schema)


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of pairs, sorted by the first, that also rises in the second."""
    tails: list[int] = []
    tops: list[int] = []
    back = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tails, b)
        tails[k:k + 1], tops[k:k + 1] = [b], [i]
        back[i] = tops[k - 1] if k else -1
    out, i = [], tops[-1] if tops else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def aligned_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Patience diff: matching positions of two line sequences, rising in both."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        places: list[dict[int, int]] = []
        for lines, start, end in ((a, a0, a1), (b, b0, b1)):
            once: dict[int, int] = {}
            for i in range(start, end):
                once[lines[i]] = -1 if lines[i] in once else i
            places.append(once)
        anchors = _in_order([(i, places[1][line]) for line, i in places[0].items()
                             if i >= 0 and places[1].get(line, -1) >= 0])
        if anchors:
            for i, j in [*anchors, (a1, b1)]:
                if a0 < i and b0 < j:
                    todo.append((a0, i, b0, j))
                a0, b0 = i, j
            # Each anchor starts the stretch after it, where the equal-start rule above picks it up.
            todo = [(x0, x1, y0, y1) for x0, x1, y0, y1 in todo if x0 < x1 and y0 < y1]
    return sorted(found)


def shared_blocks(a_lines: list[int], a_runs: list[int], lines: list[int], runs: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Blocks of the later document (first and last line) that the earlier one, ``a``, holds too.

    What is left is aligned again until every shared run is placed, so passages
    that stand in another order or repeat are found too.
    """
    common = set(a_runs) & set(runs) - {0}
    places = [i for i, run in enumerate(a_runs) if run in common]
    left = [j for j, run in enumerate(runs) if run in common]
    blocks: list[tuple[int, int]] = []
    while left:
        matches = aligned_lines([a_runs[i] for i in places], [runs[j] for j in left])
        if not matches:  # only repeated runs are left: take each one's first place
            matches = [(next(n for n, i in enumerate(places) if a_runs[i] == runs[j]), m) for m, j in enumerate(left)]
        for n, m in matches:
            i, start, end = places[n], left[m], ends[left[m]]
            i_end = i + end - start
            while i and start and a_lines[i - 1] == lines[start - 1]:
                i, start = i - 1, start - 1
            while i_end + 1 < len(a_lines) and end + 1 < len(lines) and a_lines[i_end + 1] == lines[end + 1]:
                i_end, end = i_end + 1, end + 1
            blocks.append((start, end))
        done = {left[m] for _, m in matches}
        left = [j for j in left if j not in done and not any(s <= j and ends[j] <= e for s, e in blocks)]
    return sorted(set(blocks))


def shared_line_blocks(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text", few: int = 10) -> DataFrame:
    """(id, blocks) of the documents that repeat an earlier one's lines; blocks are (first, last) line numbers."""
    lines = cut(line_table(docs.select(F.col(id_col).alias("id"), text_col).where(F.col(id_col).isNotNull()), min_words))
    runs = lines.select("id", F.explode(F.array_distinct(F.concat("runs", "short"))).alias("run")).where("run != 0")
    firsts = (runs.groupBy("run").agg(F.min("id").alias("earlier"), F.max("id").alias("latest"),
                                      F.count_distinct(F.when(F.col("run") % 2 != 0, F.col("id"))).alias("holders"))
              .where("earlier < latest").where((F.col("run") % 2 == 0) | (F.col("holders") <= few)))
    pairs = (runs.join(firsts.select("run", "earlier"), "run").where("earlier < id")
             .groupBy("earlier", "id").agg(F.collect_set(F.when(F.col("run") % 2 != 0, F.col("run"))).alias("rare")))
    both = (pairs.join(lines.drop("short"), "id")
            .join(lines.select(F.col("id").alias("earlier"), F.col("lines").alias("a_lines"), F.col("runs").alias("a_runs")), "earlier")
            .select("id", "rare", "a_lines", "a_runs", "lines", "runs", "ends"))

    def pair_blocks(rare: list[int], a_lines: list[int], a_runs: list[int], lines: list[int], runs: list[int], ends: list[int]) -> list[tuple[int, int]]:
        blocks = shared_blocks(a_lines, a_runs, lines, runs, ends)
        if rare:
            wanted = set(rare)
            a_rare, own_rare = ([line | 1 if line | 1 in wanted else 0 for line in side] for side in (a_lines, lines))
            blocks += shared_blocks(a_lines, a_rare, lines, own_rare, list(range(len(lines))))
        return blocks

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [pair_blocks(*(column.as_py() for column in row)) for row in zip(*batch.columns[1:])]
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            named = pa.array([[{"first": s, "last": e} for s, e in block] for block in blocks], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), named], ["id", "blocks"])

    schema = StructType([both.schema["id"], *StructType.fromDDL("blocks array<struct<first:int,last:int>>")])
    # A document has at most one pair per run or line of its own, so its blocks fit one row.
    return (both.mapInArrow(align, schema).where(F.size("blocks") > 0)
            .groupBy("id").agg(F.flatten(F.collect_list("blocks")).alias("blocks")).withColumnRenamed("id", id_col))


def drop_shared_lines(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text", few: int = 10) -> DataFrame:
    """All rows of ``docs`` without the passages an earlier document (smaller id) holds.

    A passage has at least ``min_words`` words or a line that at most ``few`` documents hold.
    Adds ``lines_removed`` and ``lines_left`` (lines with a word).  NULL text and
    rows with a NULL id stay as they are; rows that repeat an id are one
    document to this operator, and each gets that document's deletions; a copy
    of a whole document keeps no line, and its row stays with an empty text.
    """
    blocks = shared_line_blocks(docs, min_words, id_col, text_col, few)
    blocks = blocks.select(F.col(id_col).alias("__id"), F.col("blocks").alias("__blocks"))
    lines = F.split(F.col(text_col), "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.exists("__blocks", lambda b: (i >= b["first"]) & (i <= b["last"])))
    joined = docs.join(blocks, F.col(id_col) == F.col("__id"), "left").withColumn(
        "__kept", F.when(F.col("__blocks").isNotNull(), kept))
    full = F.filter(F.coalesce("__kept", lines, F.array()), lambda line: F.trim(line) != "")
    return (joined.withColumn("lines_removed", F.coalesce(F.size(lines) - F.when(F.col("__kept").isNotNull(), F.size("__kept")), F.lit(0)))
            .withColumn("lines_left", F.size(full))
            .withColumn(text_col, F.when(F.col("__kept").isNull(), F.col(text_col)).otherwise(F.array_join("__kept", "\n")))
            .drop("__id", "__blocks", "__kept"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages of 20 or more words, and the rare lines, that earlier documents hold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs)
