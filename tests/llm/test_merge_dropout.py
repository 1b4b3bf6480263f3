import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.merge_dropout import DropoutEncoder, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    draw = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "the", "reading", "Ünï", "▁", "<0x41>", "日本語", "🙂", "</s>", "ing", "1234", "\x00"]
    return ["", " ", "   ", "▁", " ▁ x"] + ["".join(draw.choices(parts, k=draw.randint(1, 15))) for _ in range(1500)]


def test_no_dropout_is_the_plain_encoding():
    own, plain = DropoutEncoder(MODEL, 0.0, 0), SentencePieceProcessor(model_file=MODEL)
    for text, ids in zip(texts(), own.encode(texts()).to_pylist()):
        if not {"▁", "\x00"} & set(text) and "</s>" not in text:
            assert ids == plain.encode(text), repr(text)


def test_dropout_varies_repeats_and_decodes():
    some, again, other = (DropoutEncoder(MODEL, 0.3, seed) for seed in (1, 1, 2))
    ids = some.encode(texts())
    assert some.decode(ids) == texts() and ids == again.encode(texts())
    assert [some.encode([text]).to_pylist()[0] for text in texts()[:100]] == ids.to_pylist()[:100]
    text = ["international readers remembered everything " * 30]
    assert some.encode(text) != other.encode(text)
    assert len(some.encode(text).values) > len(DropoutEncoder(MODEL, 0.0, 0).encode(text).values)
    words = some.encode_words([" international"] * 4, np.arange(4, dtype=np.uint64)).to_pylist()
    assert len(set(map(tuple, words))) > 1


def test_words_side_by_side_are_segmented_as_one_by_one():
    encoder = DropoutEncoder(MODEL, 0.2, 5)
    draw = random.Random(2)
    words = [" " * draw.randint(0, 3) + "".join(draw.choices("aeinrstlo", k=draw.randint(1, 40))) for _ in range(3000)]
    keys = np.array([draw.getrandbits(64) for _ in words], np.uint64)
    one_by_one = [encoder._long_word(w, keys[i:i + 1]) for i, w in enumerate(words)]
    assert encoder.encode_words(words, keys).to_pylist() == one_by_one


def test_every_occurrence_draws_anew():
    encoder = DropoutEncoder(MODEL, 0.1, 3)
    long_word, short_word = encoder.encode(["international " * 5000, " ".join(["in"] * 20_000)]).to_pylist()
    raw, forms = encoder.raw.to_pylist(), []
    for i in long_word:
        if raw[i].startswith(b" "):
            forms.append([])
        forms[-1].append(i)
    assert len(set(map(tuple, forms))) > 20
    whole = DropoutEncoder(MODEL, 0.0, 3).encode(["in"]).to_pylist()[0]
    # "in" joins first, then " in"; if "in" is skipped, " i" and " in" can still join.
    assert len(whole) == 1 and abs(short_word.count(whole[0]) / 20_000 - (0.9 ** 2 + 0.1 * 0.9 ** 2)) < 0.01


def test_table(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "a b", 7), (2, "a b", 7), (3, "x" * 100_000, 7)], "doc_id long, text string, ids int")
    out = encode_texts(docs, MODEL).collect()
    assert len(out) == 4 and all(r.exact for r in out) and [r.ids for r in out if r.doc_id == 1] == [[]]
    assert encode_texts(docs.where("false"), MODEL).count() == 0
