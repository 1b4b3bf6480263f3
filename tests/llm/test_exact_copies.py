import hashlib

from pyspark.sql import functions as F

from shelfwise.llm import exact_copies as copies

ROWS = [(1, "Same TEXT é"), (2, "same text é"), (3, "same text É"), (4, None), (5, ""), (6, " "), (7, "x" * 50000),
        (8, "X" * 50000), (9, "alone"), (9, "alone"), (10, "ÀB"), (11, "Àb"),
        (None, "alone"), (None, "no id"), (None, "no ID")]


def expected():
    norm = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for _, t in ROWS]
    out, seen = [], set()
    for (i, _), n in zip(ROWS, norm):
        group = [j for (j, _), m in zip(ROWS, norm) if m == n]
        keep = max((j for j in group if j is not None), default=None)
        out.append((i, keep, len(group), i == keep and n not in seen, hashlib.sha256(n.encode()).hexdigest()))
        seen |= {n} if i == keep else set()  # of repeated rows one stays
    return sorted(out, key=str)


def test_groups_match_a_plain_comparison(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("key", F.lit("a clashing name"))
    assert sorted(map(tuple, copies.exact_copies(docs).collect()), key=str) == expected()


def test_colliding_keys_form_chains(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    weak = copies.exact_copies(docs, key=lambda text: F.length(text).cast("long"), capacity=1)
    assert sorted(map(tuple, weak.collect()), key=str) == expected()
    assert copies.exact_copies(docs.where("false")).count() == 0


def test_overfull_buckets_split_until_they_fit():
    cells = copies.split_buckets({0: 5, 1: 5, 7: 3}, capacity=5, max_depth=3)
    assert cells == [(3, 0), (3, 1), (2, 1), (2, 1), (1, 1), (1, 1), (1, 1), (1, 1)]
    assert copies.split_buckets({}, 5, 2) == [(0, 0)] * 4
