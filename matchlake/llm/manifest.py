"""Merkle manifest of a dataset: one root digest, and a short proof for every row.

Every row has a digest, its leaf. The leaves of a group (say, a language) stand in order; every
``FAN_OUT`` neighbours become one parent node, whose digest covers theirs, until one node is left.
The groups' top nodes are joined in the same way into the root.

A node is labelled with the interval of leaf ranks that it covers. Its parent is the node one level
up whose interval contains its own, found by a join on the parent's bucket of ranks; its siblings
are what its own interval leaves of the parent's. No join key has more than ``FAN_OUT`` children,
however large a group is, and each level is a table of its own, so lost tasks restart from files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from matchlake.session import scratch_path

FAN_OUT = 8


def digest(*parts: Column | str) -> Column:
    """Lowercase hexadecimal sha256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its byte count, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_leaves(leaves: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Label leaves (columns ``tree`` and ``digest``) with their interval of ranks in their tree's order.

    Adds ``lo``, ``hi`` and the tree's ``size``. Rows are dealt into ranges of (tree, order), so a tree
    that holds most rows is numbered by many tasks; equal rows stand side by side in any order.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*order, "digest"]]
    dealt = _stored(leaves.repartitionByRange("tree", *keys).withColumn("part", F.spark_partition_id()), f"{path}/dealt")
    counts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                           F.sum("n").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*keys))
    numbered = dealt.withColumn("place", place).join(starts, ["tree", "part"])
    return numbered.withColumn("hi", F.col("start") + F.col("place")).withColumn("lo", F.col("hi") - 1).drop("part", "start", "place")


def build_levels(leaves: DataFrame, path: str) -> list[DataFrame]:
    """All levels of the trees over numbered leaves, the leaves first.

    Columns: ``tree``, its ``size``, the covered interval from ``lo`` up to ``hi``, and ``digest``; above
    the leaves also ``run``, the children. A tree ends at the level where one node covers it.
    """
    levels = [_stored(leaves, f"{path}/level-0")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    width = 1
    while largest > width:
        nodes = levels[-1].where(F.col("size") > width)
        width *= FAN_OUT
        runs = nodes.groupBy("tree", "size", F.floor(F.col("lo") / width).alias("bucket")).agg(
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("run"))
        parents = runs.select("tree", "size", F.element_at("run", 1)["lo"].alias("lo"), F.element_at("run", -1)["hi"].alias("hi"),
                              digest(F.array_join("run.digest", "")).alias("digest"), "run")
        levels.append(_stored(parents, f"{path}/level-{len(levels)}"))
    return levels


def _covers_tree() -> Column:
    return F.col("hi") - F.col("lo") == F.col("size")


def tops(levels: list[DataFrame]) -> DataFrame:
    """The one node of each tree that covers all of it (``tree``, ``digest``)."""
    found = [nodes.where(_covers_tree()).select("tree", "digest") for nodes in levels]
    out = found[0]
    for nodes in found[1:]:
        out = out.unionByName(nodes)
    return out


def attach_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``proof``: for each level from the leaf up, its siblings' digests left and right of it.

    ``above`` has, per ``tree``, the ``proof`` of its top node and any columns to hand down to its leaves.
    """
    handed = [c for c in above.columns if c != "tree"]
    parents = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        found = nodes.where(_covers_tree()).join(above, "tree")
        if parents is not None:
            bucket = F.floor(F.col("lo") / FAN_OUT ** (level + 1))
            wanted = parents.select(
                F.col("tree").alias("p_tree"), bucket.alias("p_bucket"), F.col("lo").alias("p_lo"), F.col("hi").alias("p_hi"),
                F.col("run").alias("p_run"), *[F.col(c).alias(f"p_{c}") for c in handed])
            inside = nodes.where(~_covers_tree()).join(wanted, (F.col("tree") == F.col("p_tree")) & (bucket == F.col("p_bucket"))
                                                       & (F.col("lo") >= F.col("p_lo")) & (F.col("hi") <= F.col("p_hi")))
            left = F.filter("p_run", lambda n: n["hi"] <= F.col("lo"))["digest"]
            right = F.filter("p_run", lambda n: n["lo"] >= F.col("hi"))["digest"]
            siblings = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
            proof = F.concat(F.array(siblings), "p_proof")
            found = found.unionByName(inside.select(
                *nodes.columns, *[(proof if c == "proof" else F.col(f"p_{c}")).alias(c) for c in handed]))
        parents = found
    return parents


def proof_digest(proof: Column | str) -> Column:
    """Digest of all siblings' digests, level by level, left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest leads to with the siblings of a proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: digest(level["left"], node, level["right"]))


def manifest(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Build the trees over ``leaves`` and return each leaf with ``subroot``, ``root`` and ``proof``.

    ``leaves`` has the columns ``group``, ``order``, ``digest`` and any others, which are kept. Groups
    stand in the order of their values' bytes, null first; leaves in that of ``order``, nulls first.
    Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    path = scratch_path(leaves.sparkSession, "manifest")
    name = F.coalesce(F.concat(F.lit("="), group), F.lit("-"))  # "-" sorts before "=", so null comes first
    levels = build_levels(number_leaves(leaves.withColumn("tree", name), order, f"{path}/rows"), f"{path}/groups")
    groups = tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = build_levels(number_leaves(groups, ["name"], f"{path}/tops"), f"{path}/root")
    root = tops(upper).select(
        "tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    above = attach_proofs(upper, root).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return attach_proofs(levels, above).drop("tree", "size", "lo", "hi")
