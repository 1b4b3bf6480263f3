import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfwise.llm import byte_tokens, packing

FOLDER = os.environ["TOKENIZER_DIR"]


def test_ids_equal_the_tokenizers_own():
    draw = random.Random(3)
    parts = [" ", "  ", "\n", " \n", "\t", "word", "Ünï", "don't", "3½", "日本", " ", "\x1f", "<|endoftext|>", "x" * 90, ".", " ", "é"]
    texts = ["", " ", "a  ", "\n "] + ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)]
    own, full = byte_tokens.ByteTokenizer(FOLDER), Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids, starts = own.encode(pa.array(texts + [None]).slice(1), closing=0)
    for text, a, b in zip(texts[1:] + [""], starts[:-1], starts[1:]):
        assert ids[a:b].tolist() == full.encode(text, add_special_tokens=False).ids + [0], repr(text)


def test_plan_holds_every_piece_and_is_near_the_bound():
    draw = np.random.default_rng(1)
    for sizes in (draw.integers(1, 65, 5000), draw.choice([20, 23, 24, 41, 44, 64], 900), np.array([7])):
        counts = np.bincount(sizes, minlength=65)
        plan = packing.plan_sequences(counts)
        held = np.zeros(65, np.int64)
        for config, n in plan:
            assert sum(config) <= 64 and n > 0
            np.add.at(held, list(config), n)
        assert (held == counts).all()
        assert sum(n for _, n in plan) <= sum(n for _, n in packing.best_fit(counts, []))
    triples = np.bincount([40, 40, 40, 30, 30, 30] * 50 + [20] * 300, minlength=91)
    planned, greedy = (sum(n for _, n in plan) for plan in (packing.plan_sequences(triples), packing.best_fit(triples, [])))
    assert 184 <= planned <= 190 < greedy


def test_pieces_tile_documents_and_sequences(spark):
    draw = random.Random(4)
    rows = [(i, None if i % 50 == 0 else "word on " * draw.randint(0, 60), 1) for i in range(400)] + [(900, "a b " * 5000, 1), (7, "twice", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4)
    out = packing.pack(docs, FOLDER, capacity=100).collect()
    full = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = {i: full.encode(t or "", add_special_tokens=False).ids + [0] for i, t, _ in rows if i != 7}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in out:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, ids in texts.items():
        at = 0
        for n, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            part = np.array(ids[at:at + r.length], "<u4")
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(part.tobytes()))
            assert n == 0 or r.length == 100
            at += r.length
        assert at == len(ids)
    assert len(by_doc[7]) == 2
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert packing.pack(docs.where("false"), FOLDER).count() == 0
