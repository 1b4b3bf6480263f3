"""Pack documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length decides how many sequences are needed,
so the plan is made on that histogram, which has at most ``capacity`` rows at any
corpus size.  A configuration is a set of lengths that fit one sequence
together.  The linear program over configurations (cover every length's count
with as few sequences as possible) is solved by multiplicative weights: lengths
that are covered too little gain weight, and a knapsack dynamic program finds the
configurations worth most under the current weights.  The solution's full
sequences are rounded down, and best fit places what is left.  Tasks then look up each piece's place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwise.llm.byte_tokens import ByteTokenizer
from shelfwise.llm.textbytes import small_batches
from shelfwise.session import cut, ship_library

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long, task int, nth long"


@lru_cache(1)
def _tokenizer(folder: str) -> ByteTokenizer:
    """One tokenizer per Python worker."""
    return ByteTokenizer(folder)


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole ones, after a first one that may be shorter."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Every document's pieces with the checksum of their ids; ``nth`` numbers a task's pieces of each length."""
    ship_library(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = _tokenizer(tokenizer_dir), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in small_batches(batches, 1, 8 << 20):  # large enough for words to repeat
            rows = []
            ids, starts = tokenizer.encode(batch.column(1), closing=0)
            for row, (begin, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                for piece, (start, length) in enumerate(cut_points(end - begin, capacity)):
                    crc = zlib.crc32(ids[begin + start:begin + start + length])
                    rows.append((row, piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
            if rows:
                row, *columns = zip(*rows)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    [id_col, "piece", "start", "length", "ids_crc32", "task", "nth"])

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *StructType.fromDDL(PIECE_SCHEMA)])
    return docs.select(id_col, "text").mapInArrow(pieces, schema)


def _knapsack(values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best value for every capacity, lengths used any number of times, and the length taken last (0: none)."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = values[1:room + 1] + best[room - 1::-1]
        k = int(worth.argmax())
        if worth[k] > best[room - 1]:
            best[room], taken[room] = worth[k], k + 1
        else:
            best[room] = best[room - 1]
    return best, taken


def _fill(room: int, taken: np.ndarray) -> list[int]:
    out = []
    while room > 0:
        if taken[room]:
            out.append(int(taken[room]))
            room -= int(taken[room])
        else:
            room -= 1
    return out


def solve_configurations(counts: np.ndarray, rounds: int = 120, rate: float = 4.0, near: float = 0.02) -> dict[tuple[int, ...], float]:
    """A fractional solution: how often to use each configuration.  ``counts[l]`` pieces have length l."""
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    covered, used = np.zeros(capacity + 1), {}
    for done in range(rounds):
        values = np.zeros(capacity + 1)
        short = covered[lengths] / counts[lengths] - done / rounds
        values[lengths] = lengths * np.exp(-rate * short)
        best, taken = _knapsack(values, capacity)
        # One configuration per leading length; those worth nearly the most share this round.
        worth = values[lengths] + best[capacity - lengths]
        leads = lengths[worth >= (1 - near) * worth.max()]
        shares = counts[leads] * np.maximum(1e-9, 1 - covered[leads] / counts[leads])
        shares *= (counts @ np.arange(capacity + 1)) / capacity / rounds / shares.sum()
        for lead, share in zip(leads.tolist(), shares.tolist()):
            config = tuple(sorted([lead, *_fill(capacity - lead, taken)], reverse=True))
            used[config] = used.get(config, 0.0) + share
            np.add.at(covered, list(config), share)
    return used


def best_fit(left: np.ndarray, groups: list[tuple[tuple[int, ...], int]]) -> list[tuple[tuple[int, ...], int]]:
    """Place the remaining pieces, longest first, into the fullest sequences with room; open new ones when none has.

    Sequences with equal contents are one group, so the work depends on the
    number of lengths, not of pieces.
    """
    capacity = len(left) - 1
    by_room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for config, n in groups:
        by_room[capacity - sum(config)].append((config, n))
    has = np.array([bool(g) for g in by_room])
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            fits = length + int(has[length:].argmax())
            if not has[fits]:
                each = capacity // length
                for config, m in (((length,) * each, n // each), ((length,) * (n % each), 1)):
                    if m and config:
                        room = capacity - sum(config)
                        by_room[room].append((config, m))
                        has[room] = True
                break
            config, m = by_room[fits].pop()
            if m > n:
                by_room[fits].append((config, m - n))
            has[fits] = bool(by_room[fits])
            by_room[fits - length].append((config + (length,), min(n, m)))
            has[fits - length] = True
            n -= min(n, m)
    return [g for room in by_room for g in room]


def plan_sequences(counts: np.ndarray, taken: float = 0.9, **options) -> list[tuple[tuple[int, ...], int]]:
    """Groups of equal sequences (their lengths, how many) that hold every piece once.

    Of the program's solution, the share ``taken`` of every configuration that
    fills its sequence is rounded down and used, so no room is lost to it and
    enough short pieces are left to fill the other sequences by best fit.
    """
    capacity, left = len(counts) - 1, counts.copy()
    groups = []
    for config, share in sorted(solve_configurations(counts, **options).items(), key=lambda c: -c[1]) if counts.any() else []:
        if sum(config) < capacity:
            continue
        lengths, times = np.unique(config, return_counts=True)
        n = min(int(taken * share), int((left[lengths] // times).min()))
        if n:
            left[lengths] -= n * times
            groups.append((config, n))
    return min(best_fit(left, groups), best_fit(counts, []), key=lambda plan: sum(n for _, n in plan))


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places by length: (length and first number in one key, first sequence, offset), sorted by key."""
    taken: dict[int, int] = {}
    keys, sequences, offsets, base = [], [], [], 0
    for config, n in plan:
        at = 0
        for length in config:
            k = taken.get(length, 0)
            keys.append((length << 48) + k)
            sequences.append(base - k)
            offsets.append(at)
            taken[length] = k + n
            at += length
        base += n
    order = np.argsort(np.array(keys, np.int64))
    return tuple(np.array(x, np.int64)[order] for x in (keys, sequences, offsets))


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Assign every piece of every document a sequence and an offset there.

    NULL text is empty and takes one token, the closing id 0.  Repeated rows are
    packed each; columns other than the id and ``text`` are ignored.
    """
    pieces = cut(tokenized_pieces(docs, tokenizer_dir, capacity, id_col))
    runs = pieces.groupBy(F.col("task").alias("run_task"), F.col("length").alias("run_length")).agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in runs.groupBy("run_length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row["run_length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts)))
    before = Window.partitionBy("run_length").orderBy("run_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("run_task", "run_length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = (pieces.join(runs, (F.col("task") == F.col("run_task")) & (F.col("length") == F.col("run_length")))
                .withColumn("nth", F.col("nth") + F.col("before"))
                .select(id_col, "piece", "start", "length", "ids_crc32", "nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = places.value
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            run = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + nth, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequences[run] + nth), pa.array(offsets[run])],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    schema = StructType([*numbered.schema.fields[:5], *StructType.fromDDL("sequence_id long, offset long")])
    return numbered.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens; the tokenizer's folder comes from TOKENIZER_DIR."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
