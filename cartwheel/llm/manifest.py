"""Merkle manifests: one digest that vouches for every record of a table.

Records become the leaves of one hash tree per part of the table, and the roots
of these trees become the leaves of the tree above. A changed record does not
need a new tree. It makes a *version* that copies only the nodes from its leaf
up to the root and shares all others, so millions of changes can be judged at
once, each against the untouched rest.

Trees are stored in aligned blocks. Within a block one task finds the copied
nodes; above it, every block carries the siblings on its way to the root, which
all versions below it share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.llm.frames import stored
from cartwheel.operators.ordering import with_positions

#: Neighbouring nodes that share a parent, and levels of a tree that one block holds.
FANOUT, HEIGHT = 8, 3
BLOCK = FANOUT**HEIGHT
PATH = "array<struct<before:string,after:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 over all values, each as its byte count, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of one block, level by level, in a tree with ``size`` nodes at the lowest of them."""
    out = [digests]
    while len(out) <= HEIGHT and FANOUT ** (len(out) - 1) < size:
        runs = ("".join(out[-1][i : i + FANOUT]) for i in range(0, len(out[-1]), FANOUT))
        out.append([sha256(run.encode()).hexdigest() for run in runs])
    return out


def block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top node of every block, as a node of the level above."""
    for batch in batches:
        tops = [levels([n["digest"] for n in nodes], size)[-1][0]
                for nodes, size in zip(batch.column("nodes").to_pylist(), batch.column("size").to_pylist())]
        sizes = [-(-size // BLOCK) for size in batch.column("size").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("tree"), pa.array(sizes, pa.int64()), batch.column("block"), pa.array(tops, pa.string())],
                                         ["tree", "size", "position", "digest"])


def node_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of every block with its siblings up to the root, those inside the block first."""
    for batch in batches:
        above = batch.select(["tree", "size", "subroot", "root", "above"])
        for row, cell in enumerate(batch.column("nodes")):
            nodes, block = cell.values, above.slice(row, 1).to_pylist()[0]
            tree = levels(nodes.field("digest").to_pylist(), block["size"])
            before, after = [], []
            for i in range(len(nodes)):
                for level in tree[:-1]:
                    run = i - i % FANOUT
                    before.append("".join(level[run:i]))
                    after.append("".join(level[i + 1 : run + FANOUT]))
                    i //= FANOUT
                before += [s["before"] for s in block["above"]]
                after += [s["after"] for s in block["above"]]
            steps = len(tree) - 1 + len(block["above"])
            ends = pa.array(range(0, (len(nodes) + 1) * steps, steps) if steps else [0] * (len(nodes) + 1), pa.int32())
            siblings = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            same = [pa.array([block[c]] * len(nodes), t) for c, t in (("tree", pa.int64()), ("subroot", pa.string()), ("root", pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [*same, nodes.field("position"), nodes.field("item"), pa.ListArray.from_arrays(ends, siblings)],
                ["tree", "subroot", "root", "position", "item", "path"])


def in_blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, size, nodes): nodes packed into aligned blocks, in order."""
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("position", "digest", "item"))).alias("nodes"))


def with_paths(blocks: DataFrame) -> DataFrame:
    """(tree, subroot, root, position, item, path) of all nodes in blocks that know the way above them."""
    item = blocks.schema["nodes"].dataType.elementType["item"].dataType
    out = StructType().add("tree", "long").add("subroot", "string").add("root", "string").add("position", "long").add("item", item)
    return blocks.mapInArrow(node_paths, out.add("path", blocks.schema["above"].dataType))


def ways_up(blocks: DataFrame, tallest: int) -> DataFrame:
    """(tree, block, root, above): the siblings from each block up to the root of its tree."""
    tops = stored(blocks.mapInArrow(block_roots, "tree long, size long, position long, digest string"), "manifest-nodes")
    if tallest <= BLOCK:
        return tops.select("tree", F.col("position").alias("block"), F.col("digest").alias("root"), F.from_json(F.lit("[]"), PATH).alias("above"))
    upper = in_blocks(tops.withColumn("item", F.lit(0)))
    known = upper.join(ways_up(upper, -(-tallest // BLOCK)), ["tree", "block"]).withColumn("subroot", F.lit(""))
    return with_paths(known).select("tree", F.col("position").alias("block"), "root", F.col("path").alias("above"))


def merkle_manifest(records: DataFrame, fields: list[str], part: str, order: str, now: dict[str, str] | None = None) -> DataFrame:
    """(key, part, leaf, subroot, root, path, changed, version) of every record.

    ``leaf`` is the digest of the record's ``fields``. The leaves of each value
    of ``part`` form a tree in ascending ``order``, and its ``subroot`` is a
    leaf of the tree over all parts, with the null part first. ``path`` holds
    the siblings from leaf to ``root``, as text to the left and to the right, so
    that anyone can check a record without the others.

    ``now`` names, for fields that may have changed since, the columns with
    their present values. ``changed`` is then the present leaf, and ``version``
    the nodes copied for it, from the leaf up to the root it gives. A version
    that ends in ``root`` proves the record unchanged.

    Nulls count as values of their own. Records with equal ``order`` follow each
    other by leaf; repeated records are leaves of their own. An empty table
    gives no rows. Other columns are not read.
    """
    new = {**dict.fromkeys(fields), **(now or {})}
    column = "`{}`".format
    leaves = stored(records.select(
        F.col(column(order)).alias("key"), F.col(column(part)).alias("part"),
        record_digest(*(F.col(column(f)) for f in fields)).alias("leaf"),
        record_digest(*(F.col(column(new[f] or f)) for f in fields)).alias("changed")), "manifest-leaves")
    placed = with_positions(leaves, [F.col(c).asc_nulls_first() for c in ("part", "key", "leaf", "changed")], "place")
    # A tree is named by the place of its first leaf, so that trees sort as their parts do.
    trees = stored(placed.groupBy(F.col("part").alias("of")).agg(F.min("place").alias("tree"), F.count("*").alias("size")), "manifest-trees")
    count, tallest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = placed.join(trees, F.col("part").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("place") - F.col("tree")).alias("position"), F.col("leaf").alias("digest"),
        F.struct("key", "part", "leaf", "changed").alias("item"))
    blocks = stored(in_blocks(nodes), "manifest-blocks")
    ways = stored(ways_up(blocks, tallest), "manifest-ways")

    subroots = with_positions(ways.filter("block = 0").select("tree", "root"), [F.col("tree")], "position").select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).alias("size"), "position", F.col("root").alias("digest"), F.col("tree").alias("item"))
    top = in_blocks(subroots)
    top = with_paths(top.join(ways_up(top, count), ["tree", "block"]).withColumn("subroot", F.lit("")))
    known = (
        blocks.join(ways.withColumnRenamed("root", "subroot"), ["tree", "block"])
        .join(top.select(F.col("item").alias("tree"), "root", "path"), "tree")
        .withColumn("above", F.concat("above", "path")).drop("path"))
    return with_paths(known).select("item.*", "subroot", "root", "path", copied_nodes(F.col("item.changed"), F.col("path")).alias("version"))


def copied_nodes(leaf: Column, path: Column) -> Column:
    """The nodes from a new ``leaf`` up to the root, all others being those of ``path``."""
    return F.aggregate(path, F.array(leaf), lambda nodes, s: F.concat(
        nodes, F.array(F.sha2(F.concat(s["before"], F.element_at(nodes, -1), s["after"]), 256))))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path, lowest level first, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
