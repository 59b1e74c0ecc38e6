"""Merkle manifests against trees built whole in memory."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bidscope.llm import merkle_manifest
from bidscope.llm.merkle_manifest import FANOUT, OpenTree, digest_of, folded_root, leaf_digest, manifest, witness_digest


def whole_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings level by level."""
    siblings: list[list[str]] = [[] for _ in leaves]
    level = [(d, [i]) for i, d in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf].append("".join(d for j, (d, _) in enumerate(run) if j != k))
        level = [(digest_of("".join(d for d, _ in run)), [x for _, below in run for x in below]) for run in runs]
    return level[0][0], siblings


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 63, 64, 65, 72, 511, 513, 600])
def test_appended_tree_equals_the_whole_one(n):
    leaves = [digest_of(str(i)) for i in range(n)]
    tree = OpenTree()
    for d in leaves:
        tree.append(d)
    root, siblings = whole_tree(leaves)
    assert tree.close() == root
    assert [[a + b for a, b in w] for w in tree.witness] == siblings


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    """(subroot, root, digest of the witness) by (group, key, digest)."""
    null_first = lambda v: (v is not None, v if v is None or isinstance(v, int) else v.encode())
    groups: dict = {}
    for group, key, digest in sorted(rows, key=lambda r: (null_first(r[0]), null_first(r[1]) if r[1] is not None else (False, 0), r[2])):
        groups.setdefault(group, []).append((key, digest))
    trees = {g: whole_tree([d for _, d in leaves]) for g, leaves in groups.items()}
    root, upper = whole_tree([r for r, _ in trees.values()])
    return {(g, k, d): (trees[g][0], root, digest_of("".join(trees[g][1][i] + upper[n])))
            for n, (g, leaves) in enumerate(groups.items()) for i, (k, d) in enumerate(leaves)}


@pytest.mark.parametrize("levels", [1, 4])
def test_blocks_of_a_distributed_tree(spark, monkeypatch, levels):
    """With one level a block holds eight leaves, so the larger trees take several rounds of block roots."""
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", FANOUT ** levels)
    pick = random.Random(levels)
    rows = [(pick.choice(["en", "en", "en", "de", None, "é", "Z"]), i, digest_of(f"leaf {i}")) for i in range(700)]
    rows += [("one", 5000, digest_of("alone")), (None, None, digest_of("no key")), ("en", 3, digest_of("same key"))]
    pick.shuffle(rows)
    table = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, doc_id long, leaf string, root string")
    listed = manifest(table, "leaf", "lang", "doc_id")
    assert sorted(listed.columns) == ["doc_id", "lang", "leaf", "root", "subroot", "witness"]
    got = listed.select("*", folded_root("leaf").alias("folded"), witness_digest().alias("proof"),
                        folded_root(F.sha2(F.lit("changed").cast("binary"), 256)).alias("broken")).collect()
    assert {(r.lang, r.doc_id, r.leaf): (r.subroot, r.root, r.proof) for r in got} == expected(rows)
    assert len(got) == len(rows) and all(r.folded == r.root != r.broken for r in got)


def test_single_rows_repeated_rows_and_none(spark):
    schema = "lang string, doc_id long, leaf string"
    one = manifest(spark.createDataFrame([("en", 1, digest_of("x"))], schema), "leaf", "lang", "doc_id").collect()
    assert [(r.subroot, r.root, r.witness) for r in one] == [(digest_of("x"), digest_of("x"), [])]
    twice = manifest(spark.createDataFrame([("en", 1, digest_of("x"))] * 2, schema), "leaf", "lang", "doc_id").collect()
    assert [r.root for r in twice] == [digest_of(digest_of("x") * 2)] * 2
    assert manifest(spark.createDataFrame([], schema), "leaf", "lang", "doc_id").collect() == []


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (1, None, "-"), (1, "-", None), (None, "", ""), (1, "é", "")]
    got = [r[0] for r in spark.createDataFrame(rows, "a long, b string, c string").select(leaf_digest("a", "b", "c")).collect()]
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert got == [digest_of("".join(map(text, r))) for r in rows] and len(set(got)) == len(rows)
