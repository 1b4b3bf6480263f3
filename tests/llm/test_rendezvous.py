import zlib

from shelfwise.llm import rendezvous
from pyspark.sql import functions as F


def test_slots_sizes_and_growth(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else "é" * (i % 5), "x") for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet"))
    out = rendezvous.shard_documents(spark, str(tmp_path)).collect()
    assert len(out) == 600
    texts = {i: (t or "").encode() for i, t, _ in rows}
    slots = {}
    for r in out:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        assert r.grown_shard in (r.shard, 24)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(24))
    assert 0 < sum(r.grown_shard == 24 for r in out) < 80


def test_weights_set_the_shares(spark):
    out = spark.range(20000).select(rendezvous.rendezvous_shard(F.col("id"), [1.0, 3.0, 0.0]).alias("s"))
    shares = {r.s: r["count"] / 20000 for r in out.groupBy("s").count().collect()}
    assert set(shares) == {0, 1} and abs(shares[1] - 0.75) < 0.02


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, 0), (1, 0), (None, 0)], "doc_id long, shard int")
    assert sorted(r.slot for r in rendezvous.number_within_shards(rows).collect()) == [0, 1, 2]
    assert rendezvous.number_within_shards(rows.where("false")).count() == 0
