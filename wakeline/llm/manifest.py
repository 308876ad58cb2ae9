"""Manifest of a dataset: a tree of digests with a proof that ties every document to its root.

Each source is a branch.  Its documents are leaves in the order of ``doc_id``, and
every node covers an interval of leaf ranks.  A node's parent is the one node of the
next level whose interval contains the node's own; intervals of one level are equally
wide, so parents are found by an equality join on the bucket in which an interval
starts.  What is left of the parent's interval without the node's own names the
siblings, which are all that a proof needs.  The roots of the sources are the leaves
of one last tree, whose root stands for the whole dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.common import Scratch, numbered

WIDTH = 16
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 over the fields, each with its length in bytes; a null differs from every value, the empty text included."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows with ``doc_id``, ``source`` and ``leaf``.

    ``path`` holds for each level the digests ``left`` and ``right`` of the document's own
    node, from its leaf to the root.  Documents without a source form a branch of their
    own, before all others; rows with one ``doc_id`` are ordered by their digests.  An
    empty table gives an empty manifest.
    """
    scratch = Scratch(leaves.sparkSession)
    columns = [f"row.{name}" for name in leaves.columns]
    branch = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("branch")
    rows = scratch.save(leaves.select(F.struct("*").alias("row"), branch, F.col("doc_id").alias("first"), F.col("leaf").alias("digest")))
    levels = grown(numbered(rows, scratch, "branch", "first", "digest"), scratch)
    sources = highest(levels).select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest", F.col("size").alias("leaves"))
    upper = grown(numbered(sources, scratch, "branch", "name"), scratch)
    top = highest(upper).select("branch", "size", F.col("digest").alias("root"), F.lit("").alias("subroot"), F.expr("cast(array() as array<struct<left string, right string>>)").alias("path"))
    tops = scratch.save(placed(upper, top).select(F.col("name").alias("branch"), F.col("leaves").alias("size"), "root", F.col("digest").alias("subroot"), "path"))
    return placed(levels, tops).select(*columns, "subroot", "root", "path")


def grown(leaves: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """The levels of each branch's tree from its leaves up, every node with the interval of ranks that it covers."""
    levels = [scratch.save(leaves.withColumn("low", F.col("rank")).withColumn("high", F.col("rank") + 1).drop("rank"))]
    while not (rest := levels[-1].where("high - low < size")).isEmpty():
        parents = rest.groupBy("branch", "size", bucket(len(levels))).agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
        levels.append(scratch.save(parents.select(
            "branch", "size", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children")))
    return levels


def bucket(level: int) -> Column:
    """Number of the interval of ``level`` in which a node starts."""
    return F.expr(f"low div {WIDTH ** level}").alias("bucket")


def highest(levels: list[DataFrame]) -> DataFrame:
    """The one node of each branch that covers all of its leaves."""
    found = [level.where("high - low = size").select("branch", "size", "digest") for level in levels]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def placed(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``path``; ``tops`` has what lies above each branch.

    From the top down, each node takes over the path of the parent that contains it
    and puts its own siblings before it.  Where a branch's tree begins, its row of
    ``tops`` takes the parent's place, without siblings.
    """
    carried = ["path", "subroot", "root"]
    parents = None
    for level in range(len(levels) - 1, -1, -1):
        begins = tops.where(f"size <= {WIDTH ** level} and size > {WIDTH ** level // WIDTH}")
        begins = begins.select("branch", F.lit(0).cast("long").alias("low"), F.col("size").alias("high"),
                               F.expr("cast(array() as array<struct<low long, high long, digest string>>)").alias("children"), *carried)
        parents = begins if parents is None else parents.select(*begins.columns).union(begins)
        parents = parents.select("branch", bucket(level + 1), F.struct("low", "high", "children").alias("parent"), *carried)
        nodes = levels[level].withColumn("bucket", bucket(level + 1)).join(parents, ["branch", "bucket"]).where("low >= parent.low and high <= parent.high")
        left = F.filter("parent.children", lambda node: node["high"] <= F.col("low"))
        right = F.filter("parent.children", lambda node: node["low"] >= F.col("high"))
        step = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
        parents = nodes.withColumn("path", F.when(F.size("parent.children") > 0, F.concat(F.array(step), "path")).otherwise(F.col("path")))
    return parents


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives together with the siblings of a path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
