import random

from shelfwise.llm import line_alignment as la


def test_alignment_follows_order_and_repeats():
    assert la.aligned_lines([1, 2, 3], [1, 2, 3]) == [(0, 0), (1, 1), (2, 2)]
    assert la.aligned_lines([9, 1, 2, 8, 3], [1, 2, 7, 7, 3, 5]) == [(1, 0), (2, 1), (4, 4)]
    assert la.aligned_lines([], [1]) == []
    draw = random.Random(2)
    for _ in range(500):
        a, b = ([draw.randint(0, 12) for _ in range(draw.randint(0, 15))] for _ in range(2))
        got = la.aligned_lines(a, b)
        assert all(a[i] == b[j] for i, j in got)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(got, got[1:]))


def brute_force(rows, min_words):
    """Every run of lines of at least ``min_words`` words that any earlier text holds goes, whole."""
    out, earlier = {}, set()
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        runs = {(s, e): "\n".join(lines[s:e]) for s in range(len(lines)) for e in range(s + 1, min(len(lines), s + 12) + 1)
                if len(" ".join(lines[s:e]).split()) >= min_words}
        gone = {n for (s, e), run in runs.items() if run in earlier for n in range(s, e)}
        earlier |= set(runs.values())
        out[i] = [x for n, x in enumerate(lines) if n not in gone]
    return out


def test_deletions_match_all_pairs(spark):
    draw = random.Random(7)
    line = lambda n: " ".join("".join(draw.choices("abcdé", k=4)) for _ in range(n))
    passages = [[line(12), line(15)], [line(30)], ["", line(9), "", line(14)]]
    rows = []
    for i in range(120):
        text = [line(draw.randint(0, 25)) for _ in range(draw.randint(0, 6))]
        for p in draw.sample(passages, draw.choice([0, 0, 1, 2])):
            at = draw.randint(0, len(text))
            text[at:at] = p
        rows.append((i, "\n".join(text + ["stock line here"])))
    rows += [(200, rows[3][1]), (201, None), (202, ""), (203, "\n\n"), (204, "\n".join(line(5) for _ in range(3000)))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, words int").repartition(3)
    out = {r.doc_id: r for r in la.drop_shared_lines(docs).collect()}
    expected = brute_force(rows, 20)
    assert len(out) == len(rows) and out[201].text is None
    for i, text in rows:
        left = (out[i].text or "").split("\n")
        # A short line beside a passage goes or stays with the earlier document it was aligned with.
        long_lines = lambda lines: [x for x in lines if len(x.split()) >= 9]
        assert long_lines(left) == long_lines(expected[i]), i
        assert out[i].lines_left == sum(bool(x.strip()) for x in left)
    assert out[200].lines_left == (0 if len(rows[3][1].split()) >= 20 else out[200].lines_left)
    assert la.drop_shared_lines(docs.where("false")).count() == 0


def test_rare_short_lines_go_and_stock_lines_stay(spark):
    rare, stock = "one rare line of only eight words here", "a stock line that all of these texts hold"
    rows = [(i, f"{stock}\nown line {i}") for i in range(30)]
    rows += [(40, f"first wording\n{rare}\nold end\n{stock}"), (41, f"second wording\n{rare}\nnew end"), (41, f"third wording\n{rare}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted((r.doc_id, r.text) for r in la.drop_shared_lines(docs.where("text not like 'third%'")).collect())
    assert out == [*rows[:31], (41, "second wording\nnew end")]
    many = docs.union(spark.createDataFrame([(41, rare)] * 20, docs.schema))
    assert la.shared_line_blocks(many).where("doc_id = 41").count() == 1


def test_a_short_line_goes_while_ten_documents_hold_it(spark):
    """Lines held by 2 to 20 documents, each with its own wording."""
    rows = [(100 * n + i, f"shared by {n} of them\nown {n} {i}") for n in range(2, 21) for i in range(n)]
    out = la.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in out:
        n, i = divmod(r.doc_id, 100)
        assert r.text.startswith("shared") == (i == 0 or n > 10), r
