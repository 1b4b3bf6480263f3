import random
import re

from shelfwise.llm import jaccard_join as jj
from shelfwise.llm.components import components


def brute_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else ({tuple(w)} if w else set())
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_components_match_all_pairs(spark):
    draw = random.Random(11)
    words = ["w%d" % i for i in range(400)]
    rows, i = [], 0
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([3, 5, 30, 90, 200]))
        for _ in range(draw.choice([1, 2, 12, 30])):
            text = [w if draw.random() > 0.015 else draw.choice(words) for w in base]
            rows.append((i, draw.choice([" ", "\n", " \t "]).join(text).title() if i % 3 else " ".join(text)))
            i += 1
    passage = " ".join(draw.choices(words, k=40))
    rows += [(1000 + k, passage + " " + " ".join(draw.choices(words, k=60))) for k in range(30)]
    rows += [(2000, None), (2001, ""), (2002, " \n "), (2003, "one"), (2004, "ONE"), (2005, "É"), (2006, "é"), (2007, "a b a b a b a b")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int").repartition(4)
    for size, percent in ((4, 85),):
        out = {r.doc_id: (r.n_shingles, r.component_id) for r in jj.jaccard_components(docs, size, percent).collect()}
        assert out == brute_force(rows, size, percent)
    assert jj.jaccard_components(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(101, 100), (100, 101)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(51)} | {(100, 100), (101, 100)}


def test_rows_without_id_stay_without_component(spark):
    text = "one text of more than five words"
    docs = spark.createDataFrame([(None, text), (None, "another text without an id at all"), (3, text), (4, text)], "doc_id long, text string")
    out = sorted(((r.doc_id, r.component_id) for r in jj.jaccard_components(docs).collect()), key=str)
    assert out == [(3, 3), (4, 3), (None, None), (None, None)]
