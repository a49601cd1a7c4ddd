"""Hash-tree manifests of a dataset, and proofs that show which rows changed.

Every row is a leaf: the SHA-256 of its fields.  The leaves of one group, such
as a language, form a tree in the order of their ids.  Two neighbours make a
parent, and a last node without neighbour makes one alone.  The groups' roots
form a tree of the same kind, whose root names the whole dataset.

A row is proven by its siblings on the way to the root.  Most rows share most
of them, so proofs are made for a block of leaves at once (a multiproof): the
block lists the nodes it can't derive from its own leaves, they are fetched in
one join, every shared parent is hashed once, and each row's proof is read off.

Scaling: a group's order comes from a range partitioning and the rows before
each partition, so no task holds a group, however much of the data it has.
Blocks have ``BLOCK`` leaves at most, and their roots are the leaves of the
blocks above them.  Only digests are shuffled, never a text.

Defined cases: a null field has its own mark and differs from an empty text.
Null groups and null ids come first.  Rows with equal ids stand in the order
of their digests.  An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstwatch.llm.runs import batch_of, runs, spark_schema
from burstwatch.session import saved

BLOCK_LEVELS = 12
BLOCK = 1 << BLOCK_LEVELS
PARTITION_SHIFT = 33  # of monotonically_increasing_id

NODES = {"tree": pa.string(), "level": pa.int32(), "position": pa.int64(), "digest": pa.string()}
COORDINATES = {"tree": pa.string(), "block": pa.int64(), "level": pa.int32(), "position": pa.int64()}
PROOFS = {
    "tree": pa.string(),
    "doc_id": pa.int64(),
    "position": pa.int64(),
    "leaf": pa.string(),
    "claimed": pa.string(),
    "siblings": pa.list_(pa.string()),
}


def field_text(field: Column) -> Column:
    """A field with its length in bytes in front, so that no two lists of fields read alike."""
    text = field.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_digest(*fields: Column) -> Column:
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def parents(nodes: list[str]) -> list[str]:
    """Parents of consecutive nodes, the first of which is a left one."""
    return [sha256("".join(nodes[k : k + 2]).encode()).hexdigest() for k in range(0, len(nodes), 2)]


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` within their ``tree`` by ``order``, and the tree's ``size``."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = saved(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("part", F.shiftright("row", PARTITION_SHIFT))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    size = F.sum("n").over(Window.partitionBy("tree"))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), size.alias("size"))
    return ordered.join(parts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def by_block(rows: DataFrame, *columns: str, block: Column | None = None) -> DataFrame:
    """``rows`` as runs of one block of a tree, in the order of ``columns``."""
    block = F.shiftright("position", BLOCK_LEVELS) if block is None else block
    rows = rows.select("tree", block.alias("block"), *columns)
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", *columns)


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``position``, ``size``, ``digest``), these included."""

    def above(level: int):
        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (tree, block), members in runs(batches, 2):
                _, sizes, nodes = zip(*members, strict=True)
                size, made = sizes[0], []
                for step in range(1, min((size - 1).bit_length(), BLOCK_LEVELS) + 1):
                    nodes = parents(nodes)
                    first = block << BLOCK_LEVELS - step
                    made += [(tree, level + step, first + k, digest) for k, digest in enumerate(nodes)]
                yield batch_of(made, NODES)

        return fold

    nodes = leaves.select("tree", F.lit(0).alias("level"), "position", "digest")
    layer, level = leaves.filter("size > 1"), 0
    while not layer.isEmpty():
        made = saved(by_block(layer, "position", "size", "digest").mapInArrow(above(level), spark_schema(NODES)), "nodes")
        nodes = nodes.unionByName(made)
        level += BLOCK_LEVELS
        sizes = layer.select("tree", F.ceil(F.col("size") / BLOCK).alias("size")).distinct().filter("size > 1")
        layer = made.filter(F.col("level") == level).join(sizes, "tree")
    return nodes


def roots(nodes: DataFrame) -> DataFrame:
    return nodes.filter("position = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("root"))


def missing_nodes(positions: set[int], size: int) -> Iterator[tuple[int, int]]:
    """Level and position of the fewest nodes that lead from the leaves at ``positions`` to the root."""
    level = 0
    while size > 1:
        yield from ((level, p ^ 1) for p in positions if p ^ 1 < size and p ^ 1 not in positions)
        positions, size, level = {p >> 1 for p in positions}, size + 1 >> 1, level + 1


def siblings_to_root(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> dict[int, list[str]]:
    """Siblings of each leaf from level to level, empty where a node has none."""
    proofs: dict[int, list[str]] = {p: [] for p in leaves}
    known, level = leaves, 0
    while size > 1:
        beside = {p: known.get(p ^ 1) or fetched.get((level, p ^ 1), "") for p in known}
        for p, proof in proofs.items():
            proof.append(beside[p >> level])
        above = {}
        for p, digest in known.items():
            if p >> 1 not in above:
                above[p >> 1] = parents([beside[p], digest] if p & 1 else [digest, beside[p]])[0]
        known, size, level = above, size + 1 >> 1, level + 1
    return proofs


def multiproofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``siblings`` that prove each of ``leaves``, all or some of those that ``nodes`` was made from.

    ``leaves`` has ``tree``, ``position``, ``size``, ``digest``, ``doc_id`` and ``claimed``.
    """

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree, block), members in runs(batches, 2):
            positions, sizes = zip(*members, strict=True)
            found = missing_nodes(set(positions), sizes[0])
            yield batch_of([(tree, block, *node) for node in found], COORDINATES)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree, _), members in runs(batches, 2):
            own, fetched = [], {}
            for member in members:
                level, position, size, digest, *_ = member
                if size is None:
                    fetched[level, position] = digest
                else:
                    own.append(member)
            proofs = siblings_to_root({m[1]: m[3] for m in own}, fetched, own[0][2])
            yield batch_of([(tree, doc_id, p, leaf, claimed, proofs[p]) for _, p, _, leaf, doc_id, claimed in own], PROOFS)

    missing = by_block(leaves, "position", "size").mapInArrow(coordinates, spark_schema(COORDINATES))
    fetched = missing.join(nodes, ["tree", "level", "position"])
    block = F.shiftright("position", BLOCK_LEVELS)
    own = leaves.select("tree", block.alias("block"), F.lit(0).alias("level"), "position", "size", "digest", "doc_id", "claimed")
    together = own.unionByName(fetched, allowMissingColumns=True)
    columns = "level", "position", "size", "digest", "doc_id", "claimed"
    return by_block(together, *columns, block=F.col("block")).mapInArrow(expand, spark_schema(PROOFS))


def folded(leaf: Column, siblings: Column, position: Column) -> Column:
    """Root that follows from a leaf, its siblings and its position."""
    steps = F.transform(siblings, lambda digest, level: F.struct(digest.alias("digest"), F.getbit(position, level).alias("right")))

    def parent(node: Column, step: Column) -> Column:
        return F.sha2(F.when(step.right == 1, F.concat(step.digest, node)).otherwise(F.concat(node, step.digest)), 256)

    return F.aggregate(steps, leaf, parent)


def proven_rows(rows: DataFrame) -> DataFrame:
    """Proof of every row of ``rows``, and whether its present state fits the manifest.

    ``rows`` has ``doc_id``, the group ``lang``, the recorded digest ``leaf``
    and ``claimed``, the digest of what the row holds now.  ``siblings`` lead
    from the leaf to the group's ``subroot``, ``upper_siblings`` from there to
    the ``root``.  ``folded_root`` follows from ``claimed`` and the siblings.
    """
    rows = rows.select(field_text(F.col("lang")).alias("tree"), "lang", "doc_id", F.col("leaf").alias("digest"), "claimed")
    leaves = saved(numbered(saved(rows, "leaves"), ["doc_id", "digest"]), "leaves")
    nodes = tree_nodes(leaves)

    groups = leaves.select("tree", "lang").distinct().join(roots(nodes).withColumnRenamed("root", "digest"), "tree")
    groups = groups.select(F.lit("").alias("tree"), "lang", "digest", F.lit(None).cast("bigint").alias("doc_id"), F.col("tree").alias("claimed"))
    groups = saved(numbered(groups, ["lang"]), "groups")
    upper_nodes = tree_nodes(groups)
    upper = multiproofs(groups, upper_nodes).join(roots(upper_nodes), "tree")
    upper = upper.select(
        F.col("claimed").alias("tree"),
        F.col("leaf").alias("subroot"),
        F.col("position").alias("upper_position"),
        F.col("siblings").alias("upper_siblings"),
        "root",
    )
    subroot = folded(F.col("claimed"), F.col("siblings"), F.col("position"))
    return (
        multiproofs(leaves, nodes)
        .join(upper, "tree")
        .drop("tree")
        .withColumn("folded_root", folded(subroot, F.col("upper_siblings"), F.col("upper_position")))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
