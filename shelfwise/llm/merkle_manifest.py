"""A Merkle manifest of a dataset, with a proof for every row.

Rows are hashed to leaves; per group (such as a language) and again over all
groups, runs of eight neighbouring nodes are hashed to their parent until one
node is left.  A proof holds a leaf's siblings on the way to the root.  It is
built by pointer jumping: a node first holds the siblings up to its parent; each
self-join of the nodes appends the segment of the node it has reached, so the
distance covered doubles until all have reached the root.  Leaves, eight times as
many as all other nodes, take their parent's finished path in the last join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.ordering import global_rank
from shelfwise.llm.exact_copies import lower_ascii
from shelfwise.session import cut

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_TOP = -1  # number of the tree over all groups


def leaf_digest(fields: Sequence[Column]) -> Column:
    """sha256 of all values, each as its byte count, a colon and the value; NULL is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings of its path hash to."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _group_node(tree: Column) -> Column:
    """A group's last node, which is a leaf of the tree over all groups."""
    return _node(F.lit(_TOP), F.lit(0), tree)


def _levels(nodes: DataFrame, widest: int) -> list[DataFrame]:
    """All parents above ``nodes`` (tree, place, width, node, digest), one frame per level.

    ``width`` counts the tree's nodes of the level, at most ``widest``;
    ``children`` holds the nodes and digests of a parent's run.
    """
    levels: list[DataFrame] = []
    while widest > 1:
        run = F.transform(F.sort_array(F.collect_list(F.struct("place", "node", "digest"))), lambda c: F.struct(c["node"], c["digest"]))
        parents = nodes.where("width > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.ceil(F.first("width") / FANOUT).alias("width"), run.alias("children"))
        node = F.when((F.col("width") == 1) & (F.col("tree") != _TOP), _group_node(F.col("tree"))).otherwise(
            _node(F.col("tree"), F.lit(len(levels) + 1), F.col("place")))
        nodes = cut(parents.withColumn("node", node).withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)))
        levels.append(nodes)
        widest = -(-widest // FANOUT)
    return levels


def _siblings(digests: Column, i: Column) -> Column:
    """The digests before and after a run's child number ``i``, counted from 0."""
    part = lambda start, count: F.array_join(F.slice(digests, start, count), "")
    return F.struct(part(F.lit(1), i).alias("left"), part(i + 2, F.lit(FANOUT)).alias("right"))


def paths_to_root(nodes: DataFrame, depth: int) -> DataFrame:
    """Extend every node's path to the root, which lies at most ``depth`` levels up.

    Nodes: node, up (the ancestor reached so far, NULL at the root), path
    (segments up to it) and subroot (known from the group's last node upwards).
    """
    reach = 1
    while reach < depth:
        reached = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"), F.col("subroot").alias("found"))
        moved = nodes.where("up is not null").join(reached, "up").select(
            "node", F.col("next").alias("up"), F.concat("path", "more").alias("path"), F.coalesce("subroot", "found").alias("subroot"))
        nodes = cut(nodes.where("up is null").unionByName(moved))
        reach *= 2
    return nodes


def merkle_proofs(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "lang",
                  keep: dict[str, Column] | None = None) -> DataFrame:
    """Hash all rows into one tree; returns the id, leaf, subroot, root and path of every row.

    ``path`` lists, from the leaf to the root, the joined digests left and right of
    the row's own node; ``keep`` adds columns computed from the row.  A group's
    rows are ordered by id, NULL first, and rows with equal ids by leaf; groups
    are ordered bytewise, NULL first.  Repeated rows are leaves each; columns
    not in ``fields`` are ignored.
    """
    kept = {f"kept_{i}": value for i, value in enumerate((keep or {}).values())}
    leaves = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf_digest([F.col(c) for c in fields]).alias("digest"),
                         *(value.alias(name) for name, value in kept.items()))
    ranked = global_rank(leaves, ["group", "id", "digest"])
    groups = ranked.groupBy("group").agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("width"), F.min("digest").alias("only"))
    groups = cut(global_rank(groups, ["group"], "tree"))
    size = groups.agg(F.max("width").alias("widest"), F.count(F.lit(1)).alias("groups")).first()
    own = groups.withColumnRenamed("group", "of_group")
    leaves = cut(ranked.join(own, F.col("group").eqNullSafe(F.col("of_group"))).select(
        "id", "digest", *kept, "tree", "width", (F.col("rank") - F.col("start")).alias("place")))

    below = _levels(leaves.select("tree", "place", "width", _node(F.col("tree"), F.lit(0), F.col("place")).alias("node"), "digest"), size["widest"] or 0)
    last = groups.where("width = 1").select("tree", F.col("only").alias("digest"))
    for level in below:
        last = last.unionByName(level.where("width = 1").select("tree", "digest"))
    last = cut(last.select(F.lit(_TOP).alias("tree"), F.col("tree").alias("place"), F.lit(size["groups"]).alias("width"),
                           _group_node(F.col("tree")).alias("node"), "digest"))
    above = _levels(last, size["groups"])
    root = (above[-1] if above else last).select("node", "digest")

    is_last = lambda node: (node["tree"] == _TOP) & (node["level"] == 0)
    subroot = lambda node, digest: F.when(is_last(node), digest).alias("subroot")
    nodes = root.select("node", F.lit(None).cast(root.schema["node"].dataType).alias("up"),
                        F.array().cast("array<struct<left:string,right:string>>").alias("path"), subroot(F.col("node"), F.col("digest")))
    for level in below[1:] + above:
        children = level.select(F.col("node").alias("up"), F.col("children.digest").alias("run"), F.posexplode("children").alias("i", "child"))
        nodes = nodes.unionByName(children.select(F.col("child.node").alias("node"), "up", F.array(_siblings(F.col("run"), F.col("i"))).alias("path"),
                                                  subroot(F.col("child.node"), F.col("child.digest"))))
    parents = paths_to_root(cut(nodes), len(below) + len(above))
    if below:
        parents = parents.join(below[0].select("node", F.col("children.digest").alias("run")), "node", "left")
    else:
        parents = parents.withColumn("run", F.lit(None).cast("array<string>"))

    parent = F.when(F.col("width") <= FANOUT, _group_node(F.col("tree"))).otherwise(
        _node(F.col("tree"), F.lit(1), F.floor(F.col("place") / FANOUT)))
    path = F.when(F.col("width") == 1, F.col("path")).otherwise(
        F.concat(F.array(_siblings(F.col("run"), (F.col("place") % FANOUT).cast("int"))), F.col("path")))
    # The root is one row.
    return (leaves.withColumn("node", parent).join(parents, "node").crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))
            .select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", path.alias("path"),
                    *(F.col(name).alias(alias) for name, alias in zip(kept, keep or {}))))


def check_lower_cased(docs: DataFrame) -> DataFrame:
    """Prove every document, and find those whose text was lower-cased behind the manifest's back.

    Where 3 divides the checksum of the id, the proof is checked with a leaf made
    from the text after lower-casing A-Z.  A NULL id or text isn't altered.
    """
    text = F.when(F.col("text").isNotNull() & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0),
                  lower_ascii(F.col("text"))).otherwise(F.col("text"))
    now = leaf_digest([text if name == "text" else F.col(name) for name in FIELDS])
    proofs = merkle_proofs(docs, keep={"leaf_now": now})
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    checked = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                            folded(F.col("leaf_now"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove all documents against one manifest, a third of them altered."""
    return check_lower_cased(spark.read.parquet(f"{tables_dir}/documents.parquet"))
