import numpy as np

from shelfwise.llm import vector_search as vs


def brute_force(queries, data, k):
    out = []
    for i, q in queries:
        scores = sorted((-int(np.dot(q, v)), j) for j, v in data if j != i)[:k]
        out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores)]
    return sorted(out)


def rows(n, spread, seed):
    draw = np.random.default_rng(seed)
    middles = draw.normal(size=(6, 8)) * 100
    return [(i, np.floor(middles[draw.integers(6)] + draw.normal(size=8) * spread).tolist()) for i in range(n)]


def test_tree_covers_and_search_skips_nothing():
    data = np.array([v for _, v in rows(3000, 20, 1)])
    tree = vs.cover_tree(data)
    todo = [tree]
    while todo:
        node = todo.pop()
        assert np.linalg.norm(data[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-9
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        todo += node.children
    ids = np.arange(3000)
    scores, found = vs.search(data[:40], ids[:40], np.full(40, -np.inf), data, ids, 10)
    want = brute_force([(i, data[i]) for i in range(40)], list(enumerate(data)), 10)
    assert [(i, n + 1, int(found[i, n]), int(scores[i, n])) for i in range(40) for n in range(10)] == want


def test_table_matches_brute_force(spark):
    data = rows(900, 10, 2) + [(1000 + i, [5.0] * 8) for i in range(300)]  # many equal vectors
    frame = spark.createDataFrame(data, "id long, vector array<double>").repartition(3)
    queries = [r for r in data if r[0] % 25 == 0]
    out = vs.top_k(frame.where("id % 25 = 0"), frame, rows_per_block=100, cells=5)
    assert sorted((r.query_id, r["rank"], r.id, int(r.score)) for r in out.collect()) == brute_force(queries, data, 10)


def test_odd_rows(spark, tmp_path):
    data = [(0, [0.5, 0.5]), (1, [0.5, None]), (2, None), (3, [float("nan"), 0.0]), (4, [float("inf"), 0.0]), (5, [-0.1, 0.2]), (100, [0.5, 0.5])]
    spark.createDataFrame(data, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    out = sorted(map(tuple, vs.nearest_embeddings(spark, str(tmp_path)).collect()))
    assert out == [(0, 1, 100, 2 * 512 * 512), (0, 2, 5, 512 * (204 - 103)), (100, 1, 0, 2 * 512 * 512), (100, 2, 5, 512 * (204 - 103))]


def test_rows_with_repeated_and_missing_ids(spark):
    data = [(100, [3, 4]), (100, [3, 4]), (3, [1, 1]), (None, [2, 2]), (7, [9]), (None, [2, 2])]
    out = vs.nearest_rows(spark.createDataFrame(data, "vec_id long, x array<long>")).collect()
    own = [(1, 100, 25), (2, None, 14), (3, None, 14), (4, 3, 7)]
    assert sorted((r["rank"], r.vec_id or -1, r.score) for r in out) == sorted((n, v or -1, s) for n, v, s in own * 2)
    assert {r.query_id for r in out} == {100}
