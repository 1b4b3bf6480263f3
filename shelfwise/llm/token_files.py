"""Token ids of a corpus as Parquet files that can be read in parts.

A file holds one row per document: its id, the number of its tokens, the place
of its first token in the file, and the ids as a list column.  Ids repeat, so
they are dictionary-encoded; places and lengths rise or vary little and are
stored as differences.  Small row groups and pages with column indexes let a
reader skip the pages that an id range doesn't touch, and a query about lengths
or places never reads the ids.  Documents lie in ascending order of their ids
within and across files, so the files together are one long token sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwise.llm.textbytes import small_batches
from shelfwise.session import ship_library, work_path

END_ID = 1
WORD_END = "</w>"  # closes every word's last token in vocabularies that mark word ends
COUNTERS = ("file", "first", "n_tokens")  # columns stored as differences


class WordEncoder:
    """Encodes whole batches of texts with a tokenizer that drops white space and case.

    No token of such a tokenizer spans a blank, so every different word is
    encoded once and its ids are kept for later batches, for ``limit`` words or
    those of one batch.
    """

    def __init__(self, tokenizer_file: str, end_id: int = END_ID, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._end_id, self._limit = end_id, limit
        self._closes_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._closes_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids = pa.array([[self._end_id]], pa.large_list(pa.int32()))

    def _learn(self, words: list[str]) -> None:
        fresh = [word for word in words if word not in self._places]
        if len(self._places) + len(fresh) > self._limit:
            self._forget()
            fresh = words
        # Words of letters alone are encoded some at a time, which is faster.
        plain = [word for word in fresh if word.isalpha()]
        other = [word for word in fresh if not word.isalpha()]
        self._places.update(zip(plain + other, range(len(self._ids), len(self._ids) + len(fresh))))
        parts = [self._encode_words(words[at:at + 10_000], together) for words, together in ((plain, 50), (other, 1)) for at in range(0, len(words), 10_000)]
        self._ids = pa.concat_arrays([self._ids, *parts])

    def _encode_words(self, words: list[str], together: int) -> pa.Array:
        """Ids of every word, encoded ``together`` at a time and parted where a token closes a word."""
        groups = [words[at:at + together] for at in range(0, len(words), together)]
        coded = self._tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)
        values, sizes = [], []
        for group, found in zip(groups, coded):
            ids = np.array(found.ids, np.int32)
            ends = np.flatnonzero(self._closes_word[ids]) + 1 if len(group) > 1 else np.array([len(ids)])
            if len(ends) != len(group):  # a word has parts of its own
                alone = [self._tokenizer.encode(word, add_special_tokens=False).ids for word in group]
                ids, ends = np.array(sum(alone, []), np.int32), np.cumsum([len(own) for own in alone])
            values.append(ids)
            sizes.append(np.diff(ends, prepend=0))
        offsets = np.cumsum(np.concatenate([[0], *sizes]))
        return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(np.concatenate(values)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of all texts as int32 lists, the closing id after each; NULL is the empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        # Words with and without capitals or a full stop are then one word; special tokens' strings stay as they are.
        # Latin letters but the dotted capital I never end in a mark, which the full stop would join, when normalised.
        plain = pc.ascii_lower(pc.replace_substring_regex(texts, r"([A-Za-zÀ-ÖØ-öø-įı-ɏ])([.,;:!?])", r"\1 \2"))
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))
        ends = np.asarray(words.offsets, np.int64) - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        known = coded.dictionary.to_pylist()
        self._learn(known)
        places = np.fromiter(map(self._places.__getitem__, known), np.int64, len(known))
        taken = self._ids.take(pa.array(np.insert(places[np.asarray(coded.indices)], ends[1:], 0)))
        starts = np.asarray(taken.offsets, np.int64)[ends + np.arange(len(ends))]
        return pa.ListArray.from_arrays(pa.array(starts - starts[0], pa.int32()), taken.flatten())


@lru_cache(1)
def _encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker, which runs on one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_file, end_id)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id",
                      row_group_bytes: int = 16 << 20, page_rows: int = 1000) -> None:
    """Encode every whole text and write the files to ``path``, a new folder.

    NULL text is empty and has only the closing id.  NULL ids come first, rows
    with equal ids lie next to each other in any order, and columns other than
    the id and ``text`` are ignored.  The tokenizer must drop white space.
    """
    ship_library(docs.sparkSession)
    # The row's own number splits a range in which one id repeats very often.
    order = [F.col(id_col).asc_nulls_first(), F.col("row_tag")]
    ordered = (docs.select(F.col(id_col), F.col("text"), F.monotonically_increasing_id().alias("row_tag"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select(id_col, "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, at = _encoder(tokenizer_file, end_id), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, 1, 5 << 20):
            ids = encoder.encode(batch.column(1))
            sizes = pc.list_value_length(ids).cast(pa.int64()).to_numpy()
            first = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(batch), file, np.int32)), pa.array(first), pa.array(sizes), ids],
                [id_col, *COUNTERS, "tokens"])

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         *StructType.fromDDL("file int, first long, n_tokens long, tokens array<int>")])
    writer = ordered.mapInArrow(encode, schema).write.option("parquet.writer.version", "PARQUET_2_0")
    for column in (id_col, *COUNTERS):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    (writer.option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows)
     .option("parquet.page.size", 256 << 10).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, tokens) of all documents; ``start`` counts the ids of all documents before.

    A filter on the id or a selection without ``tokens`` reaches the files.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy(F.col("file").alias("of_file")).agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("of_file").rowsBetween(Window.unboundedPreceding, -1))
    # One row per file.
    places = F.broadcast(totals.select("of_file", F.coalesce(before, F.lit(0)).alias("before")))
    return files.join(places, F.col("file") == F.col("of_file")).select(
        files.columns[0], (F.col("first") + F.col("before")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) counted from the ids themselves, as little-endian 32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            ends = np.asarray(ids.offsets) - ids.offsets[0].as_py()
            data = np.ascontiguousarray(np.asarray(ids.flatten()), "<u4")
            crcs = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.diff(ends).astype(np.int64)), pa.array(crcs, pa.int64())],
                                             [*batch.schema.names[:3], "ids_crc32"])

    schema = StructType([*tokens.schema.fields[:3], *StructType.fromDDL("ids_crc32 long")])
    return tokens.mapInArrow(check, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids and read back where each document's ids lie, with their checksum."""
    path = work_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_checksums(read_token_files(spark, path))
