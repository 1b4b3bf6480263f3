import numpy as np

from shelfwise.operators.recommend import recommend


def test_blocks_give_the_best_unrated_books(spark):
    draw = np.random.default_rng(3)
    n_users, n_items = 23, 31
    p, q, b = draw.normal(size=(n_users, 4)), draw.normal(size=(n_items, 4)), draw.normal(size=n_items)
    q[7], b[7] = q[19], b[19]  # a tie for every user
    rated = {(int(u), int(i)) for u, i in zip(draw.integers(0, n_users, 200), draw.integers(0, n_items, 200))} | {
        (0, i) for i in range(n_items - 2)}
    rows = [("global", 0, 3.0, [])] + [("user", u, 0.0, p[u].tolist()) for u in range(n_users)] + [
        ("item", i, float(b[i]), q[i].tolist()) for i in range(n_items)]
    model = spark.createDataFrame(rows, "side string, idx long, bias double, factors array<double>")
    books = spark.createDataFrame([(i, f"b{i}") for i in range(n_items)], "item_idx long, book_id string")
    out = recommend(model, spark.createDataFrame(sorted(rated) * 2, "user_idx long, item_idx long"), books, n=5, block=8)
    expected = {}
    for u in range(n_users):
        scores = [(-round(float(3 + b[i] + p[u] @ q[i]), 9), f"b{i}") for i in range(n_items) if (u, i) not in rated]
        expected[u] = [book for _, book in sorted(scores)[:5]]
    found = {u: [None] * len(books) for u, books in expected.items()}
    for r in out.collect():
        found[r["user_idx"]][r["rank"] - 1] = r["book_id"]
    assert found == expected and len(found[0]) == 2
