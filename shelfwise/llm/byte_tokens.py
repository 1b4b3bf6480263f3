"""Token ids of whole batches of texts; every different word of a batch is encoded once."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"


class ByteTokenizer:
    """Encodes as ``byte_bpe_50k.json`` does without added special tokens.

    The same vocabulary's rank file encodes faster.  No token spans the border
    before a blank unless the blank stands between other white space, so texts
    are encoded word by word; texts with such blanks are encoded whole, and
    texts that hold the string of a special token go to the full tokenizer.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._full_file = os.path.join(folder, "byte_bpe_50k.json")
        with open(self._full_file, encoding="utf-8") as settings:
            self._specials = [token["content"] for token in json.load(settings)["added_tokens"]]
        self._whole = "|".join([f"{_SPACE} (?:{_SPACE}|$)", *map(re.escape, self._specials)])

    @cached_property
    def _full(self):
        """The full tokenizer, which few texts need."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._full_file)

    def _encode_whole(self, text: str) -> list[int]:
        if any(s in text for s in self._specials):
            return self._full.encode(text, add_special_tokens=False).ids
        return self._encode(text)

    def encode(self, texts: pa.Array, closing: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, ``closing`` after each text, and where each text's ids start (one more entry than texts)."""
        n = len(texts)
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, self._whole)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        ends = np.asarray(words.offsets, np.int64) - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        known = coded.dictionary.to_pylist()
        firsts = [self._encode_whole(t) if w else self._encode(t.split(" ", 1)[0])
                  for t, w in zip(texts.to_pylist(), whole.to_pylist())]
        ids = pa.array([self._encode(" " + word) for word in known] + firsts + [[closing]], pa.large_list(pa.uint32()))
        index = np.asarray(coded.indices, np.int64).copy()
        index[ends[:-1]] = len(known) + np.arange(n)
        index = np.insert(index, ends[1:], len(known) + n)
        taken = ids.take(pa.array(index))
        starts = np.asarray(taken.offsets, np.int64)[ends + np.arange(n + 1)]
        return np.asarray(taken.flatten()), starts - starts[0]
