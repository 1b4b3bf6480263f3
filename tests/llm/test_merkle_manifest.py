import hashlib
import random
import string
import zlib
from collections import defaultdict

from shelfwise.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, width string, root string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return sha(*values)


def tree(level):
    """The root, and per leaf its siblings level by level."""
    paths, members = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        above, owners = [], []
        for at in range(0, len(level), 8):
            run = level[at:at + 8]
            for i, nodes in enumerate(members[at:at + 8]):
                for n in nodes:
                    paths[n].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(sha(*run))
            owners.append(sum(members[at:at + 8], []))
        level, members = above, owners
    return level[0], paths


def expected(rows):
    """Digests of rows by plain loops."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees.append(tree([leaf(*r[:5]) for r in groups[g]]))
    root, tops = tree([t[0] for t in trees])
    out = []
    for g, (subroot, paths), top in zip(order, trees, tops):
        for r, path in zip(groups[g], paths):
            now = list(r[:5])
            if None not in (r[0], r[1]) and zlib.crc32(str(r[0]).encode()) % 3 == 0:
                now[1] = r[1].translate(LOWER)
            digest = leaf(*now)
            for left, right in path + top:
                digest = sha(left, digest, right)
            out.append((r[0], leaf(*r[:5]), subroot, root, sha(*(x + y for x, y in path + top)), digest, digest == root))
    return out


def key(row):
    return tuple((v is not None, v) for v in row)


def check(spark, rows):
    got = merkle_manifest.check_lower_cased(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(rows), key=key)


def test_proofs_equal_plain_loops(spark):
    """Invented rows: long and short groups, one of a single row, NULLs, repeated ids and rows."""
    draw = random.Random(2)
    rows = [(i, draw.choice(["Some TEXT ", "plain", "É", ""]) + str(i), draw.choice(["en", "en", "en", "fr", "é", None]), "web", i % 9, "a", "b", "c")
            for i in range(700)]
    rows += [(5, None, "en", None, None, "", "", ""), (None, "No Id", "fr", "web", 5, "", "", ""), (9000, "ALONE", "zz", "web", 1, "", "", "")]
    rows += rows[3:5] * 10 + [(9001 + i, f"X{i}", "just8", None, None, "", "", "") for i in range(8)]
    check(spark, rows)


def test_many_groups_and_single_rows(spark):
    check(spark, [(i, "Text", f"l{i % 70}", None, i, "", "", "") for i in range(90)])
    check(spark, [(i, "Text", "en", None, i, "", "", "") for i in range(9)])
    check(spark, [(3, "Text", "en", None, 1, "", "", "")])


def test_no_rows(spark):
    assert merkle_manifest.check_lower_cased(spark.createDataFrame([], SCHEMA)).count() == 0
