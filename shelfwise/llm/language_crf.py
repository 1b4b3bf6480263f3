"""Language of words and documents by a linear-chain conditional random field.

Every word gets a language label, so texts that switch language are labelled
word by word.  A word's own evidence comes from its affixes, its letter
trigrams and its place in the lexicon, all hashed into one weight table; learned
transitions tie neighbouring words together.  Forward-backward over the whole
text gives each word's label probabilities; their mean is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import textbytes
from shelfwise.session import ship_library

_ROWS = 1 << 16
_BREAKS = bytes(c for c in range(128) if not chr(c).isalpha())
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # feature row x language
    transitions: np.ndarray  # language x language, log scale


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight rows of all words' features, and the word each belongs to."""
    every = np.arange(len(starts))
    spans = [(starts, ends, every)]
    for k in (1, 2, 3, 4):
        spans += [(starts, np.minimum(starts + k, ends), every), (np.maximum(ends - k, starts), ends, every)]
    inner = np.maximum(ends - starts - 2, 0)
    owner = np.repeat(every, inner)
    at = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner)
    spans.append((at, at + 3, owner))
    rows = [(textbytes.mix(textbytes.span_hashes(data, s, e) + np.uint64(kind)) % np.uint64(_ROWS)).astype(np.int32)
            for kind, (s, e, _) in enumerate(spans)]
    return np.concatenate(rows), np.concatenate([o for _, _, o in spans])


def _scores(weights: np.ndarray, rows: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, weights[rows, k], n) for k in range(weights.shape[1])], 1)


def _label_chances(evidence: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for many texts at once: word label probabilities, and expected transitions between neighbours.

    ``evidence`` has a row per word; text i's words begin at ``first[i]``.  The
    texts advance side by side, longest first, one word at a time.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
    begins = np.concatenate([[0], np.cumsum(active)])
    place = np.concatenate([first[order[:m]] + t for t, m in enumerate(active)]) if longest else np.zeros(0, np.int64)
    local = evidence[place]
    local -= local.max(1, keepdims=True)
    np.exp(local, out=local)
    step = np.exp(transitions)
    forward = np.empty_like(local)
    state = np.ones((len(order), local.shape[1]))
    for t, m in enumerate(active):
        s = slice(begins[t], begins[t] + m)
        state = (state[:m] @ step if t else state[:m]) * local[s]
        state /= state.sum(1, keepdims=True)
        forward[s] = state
    pairs = np.zeros_like(step)
    back = np.ones((len(order), local.shape[1]))
    for t in range(longest - 1, -1, -1):
        m = active[t]
        s = slice(begins[t], begins[t] + m)
        both = forward[s] * back[:m]
        forward[s] = both / both.sum(1, keepdims=True)  # not needed any more as a forward message
        if t:
            after = local[s] * back[:m]
            joint = forward[begins[t - 1]:begins[t - 1] + m]
            message = after @ step.T
            pairs += (joint / (joint * message).sum(1, keepdims=True)).T @ after * step
            back[:m] = message / message.sum(1, keepdims=True)
    local[place] = forward
    return local, pairs


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and ends of the different words, each word's entry there, and where each text's words begin."""
    data, at = textbytes.batch_bytes(texts, lower=True)
    starts, ends = textbytes.spans_between(data, _BREAKS)
    _, one, entry = np.unique(textbytes.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return data, starts[one], ends[one], entry, np.searchsorted(starts, at)


def fit(snippets: list[tuple[str, str]], rounds: int = 60, rate: float = 0.5, penalty: float = 1e-3, seed: int = 0) -> Model:
    """Learn from (text, language) snippets.

    Snippets are joined in random pairs, so the transitions are learned from
    texts with language switches.  The conditional likelihood is raised by
    gradient steps with a step size per weight.
    """
    draw = np.random.default_rng(seed)
    languages = sorted({language for _, language in snippets})
    if not languages:
        return Model([], np.zeros((_ROWS, 0)), np.zeros((0, 0)))
    snippets = [snippets[i] for i in draw.permutation(len(snippets))]
    data, starts, ends, entry, first = _words(pa.array([text for text, _ in snippets], pa.string()))
    gold = np.repeat([languages.index(language) for _, language in snippets], np.diff(first))
    first = np.append(first[:-1:2], first[-1])
    rows, owner = _features(data, starts, ends)
    k, n = len(languages), len(entry)
    target = np.eye(k)[gold]
    same_text = np.ones(max(n - 1, 0), bool)
    same_text[first[(first > 0) & (first < n)] - 1] = False
    seen = np.zeros((k, k))
    np.add.at(seen, (gold[:-1][same_text], gold[1:][same_text]), 1)
    weights, transitions = np.zeros((_ROWS, k)), np.zeros((k, k))
    weight_sum, transition_sum = np.full((_ROWS, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(rounds):
        chances, pairs = _label_chances(_scores(weights, rows, owner, len(starts))[entry], transitions, first)
        slack = np.stack([np.bincount(entry, (target - chances)[:, c], len(starts)) for c in range(k)], 1)
        slope = np.stack([np.bincount(rows, slack[owner, c], _ROWS) for c in range(k)], 1) - penalty * n * weights / 100
        weight_sum += slope ** 2
        weights += rate * slope / np.sqrt(weight_sum)
        slope = seen - pairs - penalty * transitions
        transition_sum += slope ** 2
        transitions += rate * slope / np.sqrt(transition_sum)
    return Model(languages, weights.astype(np.float32), transitions)


def label_words(model: Model, text: str) -> list[tuple[str, str]]:
    """The words of one text with their languages."""
    data, starts, ends, entry, first = _words(pa.array([text]))
    rows, owner = _features(data, starts, ends)
    chances, _ = _label_chances(_scores(model.weights, rows, owner, len(starts))[entry], model.transitions, first)
    return [(data[starts[i]:ends[i]].tobytes().decode(), model.languages[c]) for i, c in zip(entry, chances.argmax(1))]


def sample_snippets(docs: DataFrame, lang_col: str, text_col: str, texts: int, words: int) -> list[tuple[str, str]]:
    """Up to ``texts`` labelled snippets of ``words`` words, drawn by hash over all labelled rows, each from a drawn place.

    Copies of a text with one label count once.  The languages take turns, so a
    rare one gives all it has before a frequent one fills the rest.
    """
    parts = F.split(F.col(text_col), r"\s+")
    place = F.pmod(F.xxhash64(F.col(text_col), F.lit(1)), F.greatest(F.size(parts) - words, F.lit(1))).cast("int")
    rows = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.array_join(F.slice(parts, place + 1, words), " ").alias("text"), F.col(lang_col).alias("lang"),
                    F.xxhash64(text_col).alias("draw")).dropDuplicates(["lang", "draw"]))
    # A language's texts take turns in eight groups, so no task ranks a whole language.
    group = Window.partitionBy("lang", F.pmod("draw", F.lit(8))).orderBy("draw")
    drawn = (rows.withColumn("turn", F.row_number().over(group)).where(F.col("turn") <= max(1, texts // 4))
             .orderBy("turn", "draw", "lang").limit(texts))
    return [(r["text"], r["lang"]) for r in drawn.collect()]


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the mean probability of that language over all words).

    A text that is NULL or has no letter gets ``und`` with score 0.  Letters
    outside the learned scripts count as words too and take the likeliest label.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, transitions = shared.value
        names = pa.array([*languages, UNKNOWN])
        for batch in textbytes.small_batches(batches, 0, 1 << 20):
            best, score = np.full(len(batch), len(languages)), np.zeros(len(batch))
            data, starts, ends, entry, first = _words(batch.column(0))
            letters = np.asarray(pc.fill_null(pc.match_substring_regex(batch.column(0), r"\pL"), False)) & (np.diff(first) > 0)
            if languages and letters.any():
                rows, owner = _features(data, starts, ends)
                chances, _ = _label_chances(_scores(weights, rows, owner, len(starts))[entry], transitions, first)
                has_words = np.diff(first) > 0
                sums = np.zeros((len(batch), len(languages)))
                sums[has_words] = np.add.reduceat(chances, first[:-1][has_words])
                mean = sums[letters] / np.diff(first)[letters, None]
                best[letters], score[letters] = mean.argmax(1), np.clip(mean.max(1), 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], names.take(pa.array(best)), pa.array(score)],
                                             [*batch.schema.names[1:], "lang_pred", "score"])

    others = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    shaped = docs.select(F.col(text_col).alias("__text"), F.col(text_col), *others)
    schema = shaped.drop("__text").schema.add("lang_pred", "string").add("score", "double")
    return shaped.mapInArrow(label, schema)


def is_held_out(id_col: Column) -> Column:
    """A quarter of the rows, by checksum of the id, never takes part in learning."""
    return F.crc32(id_col.cast("string").cast("binary")) % 4 == 2


def learn(docs: DataFrame, texts: int = 4000, words: int = 40) -> Model:
    """Fit on at most ``texts`` snippets of ``words`` words from the rows of ``docs`` that are not held out."""
    return fit(sample_snippets(docs.where(~is_held_out(F.col("doc_id"))), "lang", "text", texts, words))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = docs.select("text", "doc_id", is_held_out(F.col("doc_id")).alias("held_out"))
    return predict(rows, learn(docs)).select("doc_id", "held_out", "lang_pred", "score")
