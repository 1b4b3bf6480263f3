import itertools
import os

import numpy as np

from shelfwise.llm import language_crf as crf


def test_forward_backward_matches_every_path():
    draw = np.random.default_rng(3)
    evidence, transitions, first = draw.normal(size=(9, 3)), draw.normal(size=(3, 3)), np.array([0, 4, 4, 9])
    got, pairs = crf._label_chances(evidence, transitions, first)
    want, want_pairs = np.zeros((9, 3)), np.zeros((3, 3))
    for a, b in zip(first[:-1], first[1:]):
        paths = list(itertools.product(range(3), repeat=b - a)) if b > a else []
        odds = np.array([np.exp(sum(evidence[a + t, y] for t, y in enumerate(p)) + sum(transitions[x, y] for x, y in zip(p, p[1:]))) for p in paths])
        for path, chance in zip(paths, odds / odds.sum() if len(odds) else []):
            for t, y in enumerate(path):
                want[a + t, y] += chance
            for x, y in zip(path, path[1:]):
                want_pairs[x, y] += chance
    assert np.allclose(got, want) and np.allclose(pairs, want_pairs)


def test_held_out_accuracy_and_switches(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = crf.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred != 'und'").collect()
    assert len(held) > 150 and np.mean([r.lang_pred == r.lang for r in held]) > 0.97
    model = crf.learn(docs)
    parts = [docs.where(f"lang = '{lang}' and doc_id % 4 = 1").first().text.split()[:25] for lang in ("en", "de", "fr")]
    labels = [lang for _, lang in crf.label_words(model, " ".join(w for p in parts for w in p))]
    third = len(labels) // 3
    assert [max(set(p), key=p.count) for p in (labels[:third], labels[third:2 * third], labels[2 * third:])] == ["en", "de", "fr"]
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "123 !", 0.5), (4, "Ünï " * 40000, 0.5), (4, "the", 0.5)], "doc_id long, text string, score double")
    out = crf.predict(odd, model).collect()
    assert [r.lang_pred == "und" for r in out] == [True, True, True, False, False] and all(0 <= r.score <= 1 for r in out)
    assert crf.predict(odd.where("false"), model).count() == 0


def test_copies_count_once_and_rare_languages_are_drawn(spark):
    rows = [(f"common text number {i}", "en") for i in range(400)] + [(f"copied text {i % 10}", "de") for i in range(3000)] + [("texte rare", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    drawn = crf.sample_snippets(docs, "lang", "text", 60, 40)
    assert len(drawn) == len(set(drawn)) == 60
    assert ("texte rare", "fr") in drawn and sum(lang == "de" for _, lang in drawn) == 10
