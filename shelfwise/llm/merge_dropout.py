"""SentencePiece BPE encoding with seeded merge dropout, and exact decoding.

Candidate merges wait in an agenda ordered by score.  Each one that comes up is
skipped for good if a hash of the seed, the text, the word's number in it and the
candidate's turn falls below the dropout rate.  So every occurrence of a word is
segmented anew, and the same seed gives the same result on any machine.  Words
none of whose merges is skipped share one segmentation, SentencePiece's own.

Words of up to ``SHORT`` characters are processed side by side: a step takes the
next candidate of every word of the batch.  Longer ones have a heap each.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.textbytes import mix, small_batches
from shelfwise.session import ship_library

SPACE = "▁"  # how the model writes a space
SHORT = 32
_NONE = np.iinfo(np.int32).max
_TURN = np.uint64(0x9E3779B97F4A7C15)


class DropoutEncoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model with byte fallback.

    Inside, a piece is known by its rank: the number of pieces with a better score.
    """

    def __init__(self, model_file: str, rate: float, seed: int):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in ids]
        plain = sorted((i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))),
                       key=model.get_score, reverse=True)
        self.ranks = {pieces[i]: rank for rank, i in enumerate(plain)}
        self.ids = np.array(plain, np.int32)
        # No merge reaches over a line break that no piece holds, so words can end there too.
        stops = SPACE if any("\n" in piece for piece in self.ranks) else SPACE + "\n"
        self.words = re.compile(f" +[^ {stops}]*|[^ {stops}]+|[{stops}]")
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        raw = [piece.encode() for piece in pieces]
        for b, i in enumerate(self.byte_ids):
            raw[i] = bytes([b])
        self.raw = pa.array(raw, pa.large_binary())
        self.characters = np.full(0x110000, -1, np.int32)
        joins = {}
        for piece, rank in self.ranks.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = rank
            for at in range(1, len(piece)):
                left, right = self.ranks.get(piece[:at]), self.ranks.get(piece[at:])
                if left is not None and right is not None:
                    joins[left * len(plain) + right] = rank
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[pair] for pair in self.pairs.tolist()], np.int32)
        self.cut, self.seed = int(rate * (1 << 32)), seed

    def _skips(self, keys: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Whether the merges that come up at these turns are skipped."""
        return mix(keys + turns.astype(np.uint64) * _TURN) >> np.uint64(32) < np.uint64(self.cut)

    def _long_word(self, word: str, key: np.ndarray | None) -> list[int]:
        """Ids of a word of any length and any characters; those the model lacks become bytes."""
        # A merge makes two new candidates at most, so fewer than three per character come up.
        skips = iter([False] * (3 * len(word)) if key is None else self._skips(key, np.arange(3 * len(word))).tolist())
        parts, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        ranks = self.ranks
        agenda = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, word, word[1:])) if pair in ranks]
        heapq.heapify(agenda)
        while agenda:
            rank, i, merged = heapq.heappop(agenda)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != merged:
                continue  # one of its parts was merged with another neighbour
            if next(skips):
                continue
            parts[i], parts[j], after[i] = merged, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
                pair = merged + parts[after[j]]
                if pair in ranks:
                    heapq.heappush(agenda, (ranks[pair], i, pair))
            if before[i] >= 0:
                pair = parts[before[i]] + merged
                if pair in ranks:
                    heapq.heappush(agenda, (ranks[pair], before[i], pair))
        out: list[int] = []
        for part in filter(None, parts):
            rank = ranks.get(part)
            out += [self.byte_ids[b] for b in part.encode()] if rank is None else [int(self.ids[rank])]
        return out

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each two neighbours form together, or ``_NONE``."""
        pair = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * len(self.ids) + right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], _NONE)

    def _short_words(self, parts: np.ndarray, keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has.

        ``parts`` has a row of characters per word, filled up with -1 and at least one -1 at the end.
        """
        n, width = parts.shape
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int32), (n, 1))
        agenda = np.full((n, width), _NONE, np.int32)
        agenda[:, :-1] = self._join(parts[:, :-1], parts[:, 1:])
        word, turn = np.arange(n), np.zeros(1, np.uint64)
        while len(word):
            i = agenda[word].argmin(1)
            rank = agenda[word, i]
            open_ = rank < _NONE
            word, i, rank = word[open_], i[open_], rank[open_]
            skipped = np.zeros(len(word), bool) if keys is None else self._skips(keys[word], turn)
            turn += np.uint64(1)
            agenda[word[skipped], i[skipped]] = _NONE
            w, i, rank = word[~skipped], i[~skipped], rank[~skipped]
            j = after[w, i]
            k, h = after[w, j], before[w, i]
            parts[w, i], parts[w, j] = rank, -1
            after[w, i], before[w, k] = k, i
            agenda[w, j] = _NONE
            agenda[w, i] = self._join(rank, parts[w, k])
            agenda[w, h] = np.where(h < 0, _NONE, self._join(parts[w, h], rank))  # -1 is the unused last column
        left = parts >= 0
        return self.ids[parts[left]], left.sum(1)

    def encode_words(self, words: list[str], keys: np.ndarray | None = None) -> pa.LargeListArray:
        """Ids of each word; its key decides which merges are skipped, and without keys none is."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        characters = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        short = (lengths <= SHORT) & (np.minimum.reduceat(characters, starts) >= 0)
        rows, ids, counts = [np.flatnonzero(~short)], [], []
        for row in rows[0].tolist():
            ids.append(np.array(self._long_word(words[row], None if keys is None else keys[row:row + 1]), np.int32))
            counts.append([len(ids[-1])])
        for width in (4, 8, 16, SHORT):  # words of like length together, to fill the rows well
            some = np.flatnonzero(short & (lengths <= width) & (lengths > (width // 2 if width > 4 else 0)))
            place = np.arange(width + 1)
            inside = place < lengths[some, None]
            parts = np.where(inside, characters[np.where(inside, starts[some, None] + place, 0)], -1)
            found, count = self._short_words(parts, None if keys is None else keys[some])
            rows.append(some)
            ids.append(found)
            counts.append(count)
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(np.concatenate(counts))]), np.concatenate(ids))
        return lists.take(pa.array(np.argsort(np.concatenate(rows))))

    def _varied(self, lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The words that may have a merge skipped: all long ones, and those with a skip among their first merges."""
        found, rest = [np.flatnonzero(lengths > SHORT)], np.flatnonzero(lengths <= SHORT)
        for turn in range(SHORT - 1):  # a word has fewer merges than characters
            rest = rest[lengths[rest] > turn + 1]
            skipped = self._skips(keys[rest], np.array([turn]))
            found.append(rest[skipped])
            rest = rest[~skipped]
        return np.concatenate(found)

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        """Ids of each text.

        A word is a run of spaces with what follows it; no piece reaches from a word into the next
        space.  The model's space sign in the text itself is written as bytes, so it stays apart from a space.
        """
        split = [self.words.findall(" " + text) if text else [] for text in texts]
        ends = np.cumsum([0, *map(len, split)])
        if not ends[-1]:
            return pa.array([[] for _ in texts], pa.large_list(pa.int32()))
        coded = pa.array(chain.from_iterable(split), pa.large_string(), size=int(ends[-1])).dictionary_encode()
        known, at = coded.dictionary.to_pylist(), np.asarray(coded.indices, np.int64)
        lists = self.encode_words(known)
        if self.cut:
            keys = np.repeat(np.array([zlib.crc32(t.encode()) for t in texts], np.uint64) << np.uint64(32), np.diff(ends))
            keys += (np.arange(len(at)) - np.repeat(ends[:-1], np.diff(ends))).astype(np.uint64)
            keys = mix(keys + mix(np.array([self.seed], np.uint64) + _TURN))
            lengths = np.fromiter(map(len, known), np.int64, len(known))[at]
            varied = self._varied(lengths, keys)
            if len(varied):
                lists = pa.concat_arrays([lists, self.encode_words([known[i] for i in at[varied].tolist()], keys[varied])])
                at = at.copy()
                at[varied] = len(known) + np.arange(len(varied))
        words = lists.take(pa.array(at))
        return pa.LargeListArray.from_arrays(np.asarray(words.offsets)[ends], words.values)

    def decode(self, ids: pa.LargeListArray) -> list[str]:
        """The exact texts that were encoded."""
        offsets = np.asarray(ids.offsets)
        pieces = self.raw.take(ids.values)
        ends = np.asarray(pa.Array.from_buffers(pa.int64(), len(pieces) + 1, [None, pieces.buffers()[1]]))[offsets].tolist()
        joined = pieces.buffers()[2].to_pybytes() if len(pieces) else b""
        return [joined[start + 1:end].decode() for start, end in zip(ends, ends[1:])]  # without the space put in front


@lru_cache(2)
def _encoder(model_file: str, rate: float, seed: int) -> DropoutEncoder:
    """One encoder per Python worker and setting."""
    return DropoutEncoder(model_file, rate, seed)


def encode_texts(docs: DataFrame, model_file: str, rate: float = 0.1, seed: int = 0, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``ids`` and add ``exact``: whether decoding them gave the text back.

    NULL text counts as empty and has no ids.
    """
    ship_library(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file, rate, seed)
        for batch in small_batches(batches, 0):
            texts = [t or "" for t in batch.column(0).to_pylist()]
            ids = encoder.encode(texts)
            exact = [back == text for back, text in zip(encoder.decode(ids), texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], ids.cast(pa.list_(pa.int32())), pa.array(exact, pa.bool_())],
                                             [*batch.schema.names[1:], "ids", "exact"])

    others = docs.select(*(c for c in docs.columns if c not in (text_col, "ids", "exact")))
    schema = StructType([*others.schema.fields, *StructType.fromDDL("ids array<int>, exact boolean")])
    return docs.select(text_col, *others.columns).mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids under a dropout of 10 %; the model's folder comes from TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "exact")
