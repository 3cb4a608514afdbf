"""A manifest that proves each document's place and contents in a dataset by one root digest.

Documents are the leaves of one hash tree for each group (a language), ordered by
id; the groups' roots are the leaves of a last tree. Every run of ``FANOUT``
neighbouring nodes has one parent, the digest of its nodes. A document's proof
lists its siblings from leaf to root, so whoever holds the root can check a
single document without the others.

No task sees a whole tree. Leaves are dealt out in aligned blocks, each a whole
subtree. Blocks then swap their roots in rounds, as in a butterfly network: a
round brings together blocks that differ in one digit of their number, and each
of them works out their common parent for itself. After as many rounds as the
block numbers have digits, every block holds the root and all siblings on the
way to it, and nothing has to be sent back down the tree.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import places, tables

FANOUT = 8

# Levels of a tree inside one block of 512 leaves.
LEVELS = 3

PROOF = "array<struct<left:string,right:string>>"


def leaf(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its value, or - if null."""
    values = [field.cast("string") for field in fields]
    framed = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*framed), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from leaf to root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _siblings(run: Column, at: Column) -> Column:
    """The nodes of a run (or of a level cut to one) before and after the one at ``at``, from 0 on."""
    return F.struct(
        F.array_join(F.slice(run, F.lit(1), at), "").alias("left"),
        F.array_join(F.slice(run, at + 2, F.lit(FANOUT)), "").alias("right"),
    )


def _subtrees(placed: DataFrame) -> DataFrame:
    """(tree, block, total, blocks, members, level0 to level2, digest): each block of leaves with the tree above them.

    placed: tree, digest, place, total and any other columns, which go to members.
    """
    size = FANOUT**LEVELS
    others = [c for c in placed.columns if c not in ("tree", "place", "total")]
    member = F.struct("place", F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    blocks = placed.groupBy("tree", F.floor(F.col("place") / size).alias("block"), "total").agg(
        F.array_sort(F.collect_list(member)).alias("members")
    )
    blocks = blocks.select("tree", "block", "total", F.ceil(F.col("total") / size).alias("blocks"), "members", F.col("members.row.digest").alias("level0"))
    for level in range(LEVELS):
        nodes = F.col(f"level{level}")
        runs = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
        parents = F.transform(runs, lambda first: F.sha2(F.array_join(F.slice(nodes, first, F.lit(FANOUT)), ""), 256))
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("total") > FANOUT**level, parents).otherwise(nodes))
    return tables.written(blocks.withColumn("digest", F.get(f"level{LEVELS}", F.lit(0))).drop(f"level{LEVELS}"), "subtrees")


def _exchanged(blocks: DataFrame) -> DataFrame:
    """(tree, block, root, upper): each block's root of the whole tree, and the siblings above the block.

    In a round, blocks meet that differ in one digit of their number. A tree's last
    subtree may have fewer blocks than the others; its blocks then also post their
    node where it would be missing. No more than FANOUT posts ever meet.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    nodes = blocks.select("tree", "block", "blocks", "digest", F.array().cast(PROOF).alias("upper"))
    span = 1  # blocks under each node of this round
    while span < most:
        node, last = F.floor(F.col("block") / span), F.floor((F.col("blocks") - 1) / span)
        low = F.col("block") - node * span
        short = (node == last) & (node % FANOUT > 0)
        lows = F.when(short, F.sequence(low, F.lit(span - 1), F.col("blocks") - last * span)).otherwise(F.array(low))
        posts = nodes.select(
            "tree", "blocks", node.alias("node"), "digest", "block", "upper", low.alias("own"), F.explode(lows).alias("low")
        )
        own = F.col("low") == F.col("own")
        post = F.struct("node", "digest", F.when(own, F.col("block")).alias("block"), F.when(own, F.col("upper")).alias("upper"))
        run = F.floor(F.col("node") / FANOUT).alias("run")
        met = posts.groupBy("tree", "blocks", run, "low").agg(F.array_sort(F.collect_list(post)).alias("posts"))
        done = F.col("blocks") <= span
        parent = F.sha2(F.array_join("posts.digest", ""), 256)
        risen = F.transform(
            "posts",
            lambda p, i: F.struct(
                p["block"].alias("block"),
                F.when(done, p["digest"]).otherwise(parent).alias("digest"),
                F.when(done, p["upper"]).otherwise(F.concat(p["upper"], F.array(_siblings(F.col("posts.digest"), i)))).alias("upper"),
            ),
        )
        nodes = met.select("tree", "blocks", F.inline(F.filter(risen, lambda p: p["block"].isNotNull())))
        span *= FANOUT
    return tables.written(nodes.select("tree", "block", F.col("digest").alias("root"), "upper"), "subtree_proofs")


def _members(blocks: DataFrame, upper: DataFrame) -> DataFrame:
    """The rows inside the blocks, each with ``proof`` and the columns of ``upper`` (tree, block, upper and others)."""
    others = [c for c in upper.columns if c not in ("tree", "block", "upper")]

    def inside(place: Column) -> Column:
        levels = []
        for level in range(LEVELS):
            at = F.floor(place / FANOUT**level).cast("int")
            run = F.slice(f"level{level}", at - at % FANOUT + 1, F.lit(FANOUT))
            levels.append(F.when(F.col("total") > FANOUT**level, _siblings(run, at % FANOUT)))
        return F.filter(F.array(*levels), lambda level: level.isNotNull())

    proven = F.transform("members", lambda m, i: F.struct(m["row"].alias("row"), F.concat(inside(i), F.col("upper")).alias("proof")))
    return blocks.join(upper, ["tree", "block"]).select("tree", *others, F.inline(proven))


def build_manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (the root of the group's tree), ``root`` and ``proof``.

    leaves: one row for each leaf with its digest as hexadecimal text, its group,
    its id and any other short columns, which stay (those called subroot, root or
    proof are replaced). ``proof`` lists, level by level from the leaf to the root,
    the joined digests of the siblings to the left and to the right. Rows without a
    group form a group of their own, the first. Rows without an id come first in
    their group. Repeated ids are leaves of their own, ordered by digest. An empty
    table gives no rows.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    kept = F.struct(*[F.col(f"`{c}`") for c in leaves.columns])
    rows = leaves.select(
        places.text_key(F.col(f"`{group}`")).alias("tree"), F.col(f"`{digest}`").alias("digest"),
        F.col(f"`{order}`").alias("id"), kept.alias("leaf"),
    )
    # Written, since dealing rows out by ranges reads them twice.
    rows = tables.written(rows, "leaves")
    blocks = _subtrees(places.numbered(rows, ["tree"], [F.col("id"), F.col("digest")]).drop("id"))
    upper = _exchanged(blocks)

    groups = upper.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    group_blocks = _subtrees(places.numbered(groups, ["tree"], [F.col("group")]))
    group_proofs = _members(group_blocks, _exchanged(group_blocks)).select(
        F.col("row.group").alias("tree"), F.col("row.digest").alias("subroot"), "root", F.col("proof").alias("last")
    )
    whole = upper.drop("root").join(group_proofs, "tree").withColumn("upper", F.concat("upper", "last")).drop("last")
    return _members(blocks, whole).select("row.leaf.*", "subroot", "root", "proof")


def manifest_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf and proof in the manifest, and whether the copy received of it still fits the root.

    As a drill, the received copies of a third of the documents (by a checksum of
    their id) have their text's A-Z in lower case.
    """
    docs = tables.read(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    leaves = docs.select("doc_id", "lang", leaf(*fields, F.col("text")).alias("leaf"), F.when(changed, leaf(*fields, text)).alias("received"))
    proven = build_manifest(leaves).withColumn("folded_root", fold(F.coalesce("received", "leaf"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
