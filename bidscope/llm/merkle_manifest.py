"""Merkle manifest of a table: one tree of digests for each group of rows, one more over the groups, a witness for each row.

Leaves are appended in order to subtrees that are still open. Whenever a run of
eight siblings is complete, the witness of every leaf below it grows by that
leaf's siblings, and their digest is appended one level up; so a leaf holds a
partial witness at all times and a full one when its tree is closed. A task
appends one aligned block of leaves. The roots of the blocks are further
appends, handled in the same way, and what a block's root gains is added to the
witness of each of its leaves. No task sees more than a block, however
many rows a tree has.

A digest is the SHA-256 of its inputs' texts, in lower-case hexadecimal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bidscope.llm.staging import small_side, stage

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS
PARTITION_SHIFT = 33  # monotonically_increasing_id holds the partition above this bit and the row below it
SMALL_WITNESSES = 20_000

_STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])
_ARROW_WITNESS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class OpenTree:
    """A tree that digests are appended to, with the witness of each leaf so far."""

    def __init__(self) -> None:
        self.witness: list[list[tuple[str, str]]] = []
        self.waiting: list[list[tuple[str, int]]] = [[]]  # for each level, nodes without all their siblings and their first leaves

    def append(self, digest: str) -> None:
        self.witness.append([])
        self._add(0, digest, len(self.witness) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append((digest, first))
        if len(self.waiting[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Ends a run of siblings; nothing waits below it, so it reaches to the last leaf."""
        run, self.waiting[level] = self.waiting[level], []
        digests = [d for d, _ in run]
        for i, (start, end) in enumerate(zip([f for _, f in run], [*(f for _, f in run[1:]), len(self.witness)])):
            step = "".join(digests[:i]), "".join(digests[i + 1:])
            for leaf in range(start, end):
                self.witness[leaf].append(step)
        self._add(level + 1, digest_of("".join(digests)), run[0][1])

    def close(self, levels: int | None = None) -> str:
        """The root ``levels`` above the leaves, or at the lowest level with a single node."""
        level = 0
        while level < levels if levels is not None else sum(map(len, self.waiting)) > 1:
            if self.waiting[level]:
                self._complete(level)
            level += 1
        return next(nodes[0][0] for nodes in self.waiting if nodes)


def _append_block(block: pa.Table) -> pa.Table:
    """A block's leaves in order, with their witnesses within it and its root."""
    block = block.take(pa.array(np.argsort(block.column("at").to_numpy())))
    tree = OpenTree()
    for digest in block.column("digest").to_pylist():
        tree.append(digest)
    top = tree.close(BLOCK_LEVELS if block.column("size")[0].as_py() > BLOCK else None)
    return block.append_column("witness", pa.array(tree.witness, _ARROW_WITNESS)) \
        .append_column("root", pa.array([top] * block.num_rows, pa.string()))


def _grow(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, size, digest, row) with the ``root`` of their tree and their ``witness`` up to it."""
    schema = T.StructType([*nodes.schema.fields, T.StructField("witness", T.ArrayType(_STEP)), T.StructField("root", T.StringType())])
    grown = stage(nodes.groupBy("tree", F.expr(f"at div {BLOCK}")).applyInArrow(_append_block, schema), "subtrees")
    blocks = grown.where((F.col("size") > BLOCK) & (F.col("at") % BLOCK == 0)).select(
        "tree", F.expr(f"at div {BLOCK}").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.col("root").alias("digest"), F.struct(F.lit(0).alias("none")).alias("row"))
    if blocks.isEmpty():
        return grown
    above = stage(_grow(blocks).select(
        F.col("tree").alias("upper_tree"), F.col("at").alias("block"), F.col("root").alias("upper_root"),
        F.col("witness").alias("upper_witness")), "upper-witnesses")
    joined = grown.join(small_side(above, SMALL_WITNESSES), F.col("tree").eqNullSafe(F.col("upper_tree"))
                        & (F.expr(f"at div {BLOCK}") == F.col("block")), "left")
    return joined.select(
        "tree", "at", "size", "digest", "row",
        F.when(F.col("block").isNull(), F.col("witness")).otherwise(F.concat("witness", "upper_witness")).alias("witness"),
        F.coalesce("upper_root", "root").alias("root"))


def _in_order(rows: DataFrame, tree: Column, order: Sequence[Column], digest: Column) -> DataFrame:
    """(tree, at, size, digest, row): each row's place in its tree and the tree's number of rows.

    Rows are dealt out by ranges of (tree, order), so a tree of any size is
    spread over tasks; its places follow from the counts of the ranges.
    """
    keyed = rows.select(tree.alias("tree"), digest.alias("digest"), F.struct(*order).alias("by"), F.struct("*").alias("row"))
    ranges = ["tree", "by", "digest", "tie"]
    placed = stage(keyed.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*ranges)
                   .sortWithinPartitions(*ranges).drop("by", "tie").withColumn("spot", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("spot", PARTITION_SHIFT)
    counts = placed.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("spot").alias("first"))
    per_tree = Window.partitionBy("tree")
    starts = stage(counts.select(
        F.col("tree").alias("of"), "part", "first", F.sum("n").over(per_tree).alias("size"),
        (F.sum("n").over(per_tree.orderBy("part")) - F.col("n")).alias("start")), "ranges")
    return placed.join(small_side(starts), F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        "tree", (F.col("spot") - F.col("first") + F.col("start")).alias("at"), "size", "digest", "row")


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a row's values, each as its length in bytes, a colon and its text, or ``-`` if it is null."""
    text = lambda c: (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(c)), F.lit(":"), text(c)), F.lit("-")) for c in columns))
                  .cast("binary"), 256)


def manifest(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``witness``.

    The rows of each value of ``group`` (null is one too) form a tree of their
    ``digest`` values by rising ``order``, with root ``subroot``; the subroots
    form one more by rising group. Nulls come first. Rows of equal order are
    taken by digest; repeated rows are separate leaves. ``witness`` lists
    for each level up to ``root`` the digests before and after the row's own.
    Columns of ``rows`` with one of the three new names are replaced; an
    empty table gives an empty manifest.
    """
    leaves = _grow(_in_order(rows, F.col(group), [F.col(order)], F.col(digest)))
    leaves = stage(leaves, "witnesses")
    tops = leaves.where("at = 0").select("tree", F.col("root").alias("subroot"))
    upper = _grow(_in_order(tops, F.lit(0), [F.col("tree")], F.col("subroot"))).select(
        F.col("row.tree").alias("of"), F.col("witness").alias("upper_witness"), F.col("root").alias("top"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "witness")]
    return leaves.join(small_side(stage(upper, "group-witnesses"), SMALL_WITNESSES), F.col("tree").eqNullSafe(F.col("of"))).select(
        *kept, F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("witness", "upper_witness").alias("witness"))


def folded_root(digest: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a leaf's digest leads to by its witness: the manifest's root only if the row is unchanged."""
    return F.aggregate(witness, F.col(digest) if isinstance(digest, str) else digest, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def witness_digest(witness: str | Column = "witness") -> Column:
    """One digest for a whole witness."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)
