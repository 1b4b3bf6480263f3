import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from shelfwise.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", "word", "Words", "ÜNÏ", "ü", "̈", "don't", "'S", "3½", "日本",
         "<|endoftext|>", "<|STARTOFTEXT|>", "x" * 90, ".", "!?", ".̈", "é", "ΑΣ", "İ", "\u0958"]


def odd_texts(n=600):
    """Invented strings of words, blanks and marks."""
    draw = random.Random(3)
    return ["", " ", "a  ", "\n ", None] + ["".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(n)]


def own_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_ids_equal_the_tokenizers_own():
    tokenizer, texts = Tokenizer.from_file(FILE), odd_texts(3000)
    encoder = token_files.WordEncoder(FILE, limit=900)
    got = [ids for at in range(0, len(texts), 500) for ids in encoder.encode(pa.array(texts[at:at + 500])).to_pylist()]
    for text, ids in zip(texts, got):
        assert ids == own_ids(tokenizer, text), repr(text)


def test_files_read_back_in_order(spark, tmp_path):
    texts = odd_texts() + ["long words " * 30_000]
    ids = [None, None, 7, 7, 7] + list(range(100, 100 + len(texts) - 5))
    order = random.Random(4).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(ids[i], texts[i], -1, "clash") for i in order], "doc_id long, text string, first int, tokens string")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs.repartition(5), path, FILE, row_group_bytes=1 << 16, page_rows=50)
    tokenizer = Tokenizer.from_file(FILE)
    rows = sorted(token_files.token_checksums(token_files.read_token_files(spark, path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    expected = [(i, zlib.crc32(np.array(own_ids(tokenizer, t), "<u4"))) for i, t in zip(ids, texts)]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.ids_crc32) for r in rows), key=key) == sorted(expected, key=key)

    meta = [pq.ParquetFile(f).metadata for f in glob.glob(path + "/*.parquet")]
    columns = [m.row_group(g).column(c) for m in meta for g in range(m.num_row_groups) for c in range(m.num_columns)]
    assert all(c.has_column_index and c.has_offset_index for c in columns)
    for c in columns:
        assert ("DELTA_BINARY_PACKED" if c.path_in_schema in ("doc_id", "first", "n_tokens") else "RLE_DICTIONARY") in c.encodings or \
            c.path_in_schema == "file", (c.path_in_schema, c.encodings)


def test_reads_are_selective(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.range(300).selectExpr("id as doc_id", "repeat('word ', id) as text"), path, FILE)
    some = token_files.read_token_files(spark, path).where("doc_id between 20 and 21").select("doc_id", "start", "n_tokens")
    assert [tuple(r) for r in some.orderBy("doc_id").collect()] == [(20, 210, 21), (21, 231, 22)]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan and "GreaterThanOrEqual(doc_id,20)" in plan


def test_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "none"), FILE)
    assert token_files.token_checksums(token_files.read_token_files(spark, str(tmp_path / "none"))).count() == 0
