"""Near-duplicate documents: all pairs with shingle sets of Jaccard similarity 0.8 or more, as components.

1. Every text becomes its set of distinct 5-word shingles; equal sets are one
   vertex, named by the smallest id that has it.
2. Partition signatures (``bidscope.llm.shingles``) are shuffled once; only
   those that several vertices share are kept, one for each group of holders.
3. The vertices of a signature are compared with one of them, the pivot, and
   not with each other. The pivot is the vertex that shares most signatures
   with others: in a family of edited copies that is the least edited one, and
   most signatures of the family name the same pivot. A vertex with less than
   0.6 in common with the pivot cannot be alike to one that is alike to the
   pivot (Jaccard distance is a metric), so it waits for another pivot.
   Vertices between 0.6 and 0.8 are compared with the pivot's whole
   neighbourhood in blocks of bounded size, of which only a spanning forest of
   links leaves the task.
4. Copies with so many edits that they are near no pivot still share parts with
   their whole family. If the first round leaves many pairs, its vertices are
   signed anew by the fifth of their shingles that fewest others have: alike
   sets share one of these, and mere relatives hardly ever do.
5. When few pairs are left they are compared directly. The links' connected
   components are the result; no link is left out.

Most pairs that meet in a signature do so by chance. Parity sketches, about a
twentieth of a text in size, prove nearly all of these to be below 0.6, so
that texts are only moved for pairs that may be alike.

Work and shuffled rows follow the number of shingles, also in groups of
thousands of copies. Only the block comparison grows with the product of a
group's borderline copies and its size; it is spread over tasks by blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidscope.llm.shingles import parity_distance, set_slices, signatures
from bidscope.llm.staging import small_side, stage
from bidscope.llm.words import mix, texts_in
from bidscope.operators.identity import connected_components

COMMON_SHINGLES = 1 << 17
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 19
PIVOT_ROUNDS = 8


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest and sketch of each text; a slice's first row also lists the shingles several of its texts have."""
    for batch in batches:
        ids = batch.column(0)
        for at, sets in set_slices(texts_in(batch.column(1))):
            n = len(sets.size)
            values, count = np.unique(sets.values, return_counts=True)
            usual = [{"shingle": v, "texts": c} for v, c in
                     zip(values[count > 1].view(np.int64).tolist(), count[count > 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(at, n), pa.array(sets.size, pa.int64()), pa.array(sets.digests().view(np.int64)),
                 pa.array(sets.parities(), pa.binary()), pa.array([usual] + [None] * (n - 1), _COUNTS)],
                ["id", "n_shingles", "digest", "parity", "usual"])


_COUNTS = pa.list_(pa.struct([("shingle", pa.int64()), ("texts", pa.int64())]))


def _sign(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, sets in set_slices(texts_in(batch.column(1))):
                first = np.array([not (d in seen or seen.add(d)) for d in sets.digests().tolist()], dtype=bool)
                owner, signed = signatures(sets, first, common)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed.view(np.int64)), pa.array(ids[at + owner])], ["signature", "id"])
    return run


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each slice of texts and how many of its texts have them."""
    for batch in batches:
        for _, sets in set_slices(texts_in(batch.column(1))):
            values, count = np.unique(sets.values, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(count, pa.int64())], ["shingle", "texts"])


def _rarest(usual: np.ndarray, held: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The fifth of each text's shingles that fewest texts have, by ``held`` for those in ``usual`` (sorted), and else one.

    They are named apart for each band of sizes that the set is in.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, sets in set_slices(texts_in(batch.column(1))):
                texts = np.ones(len(sets.values), dtype=np.int64)
                if len(usual):
                    place = np.minimum(np.searchsorted(usual, sets.values), len(usual) - 1)
                    texts = np.where(usual[place] == sets.values, held[place], texts)
                rank = np.empty(len(texts), dtype=np.int64)
                rank[np.lexsort((sets.values, texts, sets.owner))] = np.arange(len(texts)) - sets.first[sets.owner]
                size = sets.size[sets.owner]
                for band, named in sets.by_band():
                    named = named[rank[named] <= size[named] // 5]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mix(sets.values[named] + band).view(np.int64)), pa.array(ids[at + sets.owner[named]]),
                         pa.array(rank[named] <= size[named] // 9)], ["signature", "id", "early"])
    return run


def _hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches leave room for a similarity of 0.6: sets that alike differ in a quarter of their sizes' sum."""
    for batch in batches:
        sizes = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()).tolist()
        kept = [4 * parity_distance(a, b) <= size for a, b, size in zip(
            batch.column("parity_a").to_pylist(), batch.column("parity_b").to_pylist(), sizes)]
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared and total shingles of each pair of texts."""
    for batch in batches:
        a, b, left, right = batch.columns
        right = right.to_pylist()
        for at, sets in set_slices(left.to_pylist()):
            n = len(sets.size)
            shared, either = [], []
            others = (s.values[i:j] for _, s in set_slices(right[at:at + n]) for i, j in zip(s.first[:-1], s.first[1:]))
            for i, j, other in zip(sets.first[:-1], sets.first[1:], others):
                shared.append(len(np.intersect1d(sets.values[i:j], other, assume_unique=True)))
                either.append(int(j - i) + len(other) - shared[-1])
            yield pa.RecordBatch.from_arrays(
                [a.slice(at, n), b.slice(at, n), pa.array(shared, pa.int64()), pa.array(either, pa.int64())],
                ["a", "b", "shared", "either"])


def _hopeful_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` (a, b) without those that sizes or sketches prove to be below 0.6."""
    own = [sketches.select(F.col("id").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("parity").alias(f"parity_{c}"))
           for c in "ab"]
    return pairs.join(own[0], "a").join(own[1], "b").where("5 * least(size_a, size_b) >= 3 * greatest(size_a, size_b)").select(
        "a", "b", "size_a", "size_b", "parity_a", "parity_b").mapInArrow(_hopeful, "a long, b long")


def _texts_of(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` that ``pairs`` name."""
    named = stage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "named")
    return stage(texts.join(small_side(named), "id", "left_semi"), "texts")


def _similarity(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the numbers of ``shared`` shingles and of those in ``either``.

    Texts are joined rather than their sets: they are half as large.
    """
    own = [texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    return pairs.join(own[0], "a").join(own[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _compare, "a long, b long, shared long, either long")


def _block_links(block: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the links between a block's borderline sets and its others."""
    out: list[tuple[int, int]] = []
    left, right = block[block["border"]], block[~block["border"]]
    if len(left) and len(right):
        ids = right["id"].to_numpy()
        sets = [s.values[i:j] for _, s in set_slices(right["text"].to_list()) for i, j in zip(s.first[:-1], s.first[1:])]
        asked = [s.values[i:j] for _, s in set_slices(left["text"].to_list()) for i, j in zip(s.first[:-1], s.first[1:])]
        size = np.array([len(s) for s in sets])
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(ids)), size)
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        tree = np.arange(len(ids) + len(left))
        place = {v: i for i, v in enumerate(ids.tolist())}
        for i, (x, shingles) in enumerate(zip(left["id"].tolist(), asked)):
            low, high = (np.searchsorted(values, shingles, side) for side in ("left", "right"))
            count = high - low
            hits = owner[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
            shared = np.bincount(hits, minlength=len(ids))
            linked = np.flatnonzero((5 * shared >= 4 * (size + len(shingles) - shared)) & (ids != x))
            own = place.get(x, len(ids) + i)
            trees, one = np.unique(tree[linked], return_index=True)
            out += [(x, ids[linked[k]]) for t, k in zip(trees, one) if t != tree[own]]
            tree[np.isin(tree, np.append(trees, tree[own]))] = tree[own]
    return pd.DataFrame(out, columns=["src", "dst"], dtype="int64")


def _neighbourhood_links(near: DataFrame, texts: DataFrame) -> DataFrame:
    """Links of the borderline vertices of each pivot with all vertices near it, compared block by block."""
    blocks = near.groupBy("a").agg(
        F.ceil(F.count_if("border") / BLOCK_SETS).alias("rows"),
        F.ceil(F.greatest(F.sum("either") / BLOCK_SHINGLES, F.count("*") / (16 * BLOCK_SETS))).alias("columns"),
    ).where("rows > 0")
    sized = near.join(blocks, "a").select("a", F.col("b").alias("id"), "border", "rows", "columns").join(texts, "id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    spot = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    left = sized.where("border").select("a", spot("rows").alias("r"), every("columns").alias("c"), "id", "text", "border")
    right = sized.select("a", every("rows").alias("r"), spot("columns").alias("c"), "id", "text",
                         F.lit(False).alias("border"))
    return left.unionByName(right).groupBy("a", "r", "c").applyInPandas(_block_links, "src long, dst long")


def _with_weights(shared: DataFrame) -> DataFrame:
    """``shared`` (signature, id) with the ``weight`` of each id: how often it meets others in a signature."""
    holders = shared.groupBy("signature").agg(F.count("*").alias("holders"))
    weights = shared.join(holders, "signature").groupBy("id").agg(F.sum("holders").alias("weight"))
    return shared.join(weights, "id").select("signature", "id", "weight")


def _open(rows: DataFrame) -> DataFrame:
    """The ``rows`` with pairs still to compare: ``open`` counts them. One of a pair has to hold the signature ``early``."""
    holders = lambda *by: F.when(F.col("early"), F.count("*").over(Window.partitionBy(*by))).otherwise(
        F.count_if("early").over(Window.partitionBy(*by)))
    met = F.when(F.col("near").isNull(), F.col("early").cast("long")).otherwise(holders("signature", "near"))
    return rows.withColumn("met", met).withColumn("open", holders("signature") - F.col("met")).where("open > 0").drop("met")


def _few_pairs(left: DataFrame) -> bool:
    """Whether the open pairs are few for the rows, or no vertex is left that could be a pivot."""
    rows, alone, pairs = left.agg(F.count("*"), F.count_if(F.col("near").isNull()), F.sum("open")).first()
    return not alone or pairs <= 16 * rows


def _most_held(counts: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the shingles in ``counts`` (shingle, texts) that ``least`` texts have, those of most texts, sorted, and their texts."""
    rows = counts.groupBy("shingle").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least).orderBy(
        F.desc("texts"), "shingle").limit(COMMON_SHINGLES).collect()
    shingles = np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.array([r[1] for r in rows], dtype=np.int64)[order]


def _signed_by_rarest(left: DataFrame, close: DataFrame, texts: DataFrame) -> DataFrame:
    """The vertices of ``left``, as (signature, id, weight, near, early), signed by their rarest shingles.

    Alike sets have four fifths of the larger and eight ninths of the smaller
    in common. So in any order of all shingles, the first that they share is
    in the first fifth (and one more) of the larger, and ``early``, in the
    first ninth (and one more), of the smaller. The order is by the number of
    texts, as far as a table of bounded size tells it: that of the shingles
    which most texts have, so that large families are told apart first.
    ``close`` has the vertices b near each pivot a so far; ``near`` is the one
    of them with most others near it.
    """
    families = close.groupBy("a").agg(F.count("*").alias("family"))
    near = close.join(families, "a").groupBy(F.col("b").alias("id")).agg(
        F.max_by("a", F.struct("family", "a")).alias("near"))
    vertices = stage(left.select("id").distinct().join(near, "id", "left"), "vertices")
    own = stage(texts.join(small_side(vertices.select("id")), "id", "left_semi").select("id", "text"), "own-texts")
    usual, held = _most_held(own.mapInArrow(_held, "shingle long, texts long"), 2)
    per = Window.partitionBy("signature")
    rarest = stage(own.mapInArrow(_rarest(usual, held), "signature long, id long, early boolean").withColumns({
        "low": F.min("id").over(per), "high": F.max("id").over(per),
    }).where("low < high").groupBy("signature", "id").agg(F.bool_or("early").alias("early")), "rarest")
    return _with_weights(rarest.select("signature", "id")).join(rarest, ["signature", "id"]).join(vertices, "id").select(
        "signature", "id", "weight", "near", "early")


def _links(shared: DataFrame, sketches: DataFrame, texts: DataFrame) -> list[DataFrame]:
    """All links among vertices that share a signature, up to those implied by others.

    ``shared`` has (signature, id, weight). ``near`` names a pivot within 0.6 of the
    vertex: vertices near the same pivot have been compared with each other.
    """
    found = []
    left = shared.withColumns({"near": F.lit(None).cast("long"), "early": F.lit(True)})
    for done in range(PIVOT_ROUNDS):
        pivots = left.where("near IS NULL").groupBy("signature").agg(F.max_by("id", F.struct("weight", "id")).alias("a"))
        against = left.join(pivots, "signature", "left").where("a IS NULL OR id != a")
        pairs = against.where("a IS NOT NULL").select("a", F.col("id").alias("b")).distinct()
        pairs = stage(_hopeful_pairs(pairs, sketches), "pairs")
        near_texts = _texts_of(pairs, texts)
        compared = stage(_similarity(pairs, near_texts), "compared")
        found.append(compared.where("5 * shared >= 4 * either").select(F.col("a").alias("src"), F.col("b").alias("dst")))
        close = compared.where("5 * shared >= 3 * either").select(
            "a", "b", "either", F.expr("5 * shared < 4 * either").alias("border"))
        found.append(stage(_neighbourhood_links(close, near_texts), "links"))
        rest = against.join(compared.withColumnRenamed("b", "id"), ["a", "id"], "left").where(
            "shared IS NULL OR 5 * shared < 4 * either").select(
            "signature", "id", "weight", "early",
            F.coalesce("near", F.when(F.expr("5 * shared >= 3 * either"), F.col("a"))).alias("near"))
        left = stage(_open(rest), "left")
        if _few_pairs(left):
            break
        if not done:
            left = stage(_open(_signed_by_rarest(left, close, texts)), "left")
            if _few_pairs(left):
                break
    first, second = (left.select("signature", *(F.col(n).alias(f"{n}_{c}") for n in ("id", "near", "early"))) for c in "ab")
    pairs = first.where("early_a").join(second, "signature").where(
        "(id_a < id_b OR NOT early_b) AND (near_a IS NULL OR near_b IS NULL OR near_a != near_b)").select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
    pairs = stage(_hopeful_pairs(pairs, sketches), "pairs")
    found.append(_similarity(pairs, _texts_of(pairs, texts)).where("5 * shared >= 4 * either").select(
        F.col("a").alias("src"), F.col("b").alias("dst")))
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each row of ``docs``.

    Words are runs of characters other than space and 0x09-0x0D, A-Z read as
    a-z; a text with one to four words is one shingle, one without words (or a
    null text) has none and no links. ``component_id`` is the smallest id
    reachable by links, the own id included. Rows without an id are compared
    with nothing and keep a null component. An id names one text: its repeated
    rows are returned as often as they come, with one component. Other columns
    of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stage(texts.mapInArrow(
        _describe, "id long, n_shingles long, digest long, parity binary, usual array<struct<shingle:long,texts:long>>"), "sets")
    common, _ = _most_held(described.select(F.explode("usual").alias("u")).select("u.*"), 4)

    known = described.where("id IS NOT NULL AND n_shingles > 0").select("id", "n_shingles", "digest")
    groups = stage(known.groupBy("digest", "n_shingles").agg(
        F.min("id").alias("vertex"), F.max("id").alias("last")).where("vertex < last").drop("last"), "copies")
    copies = known.join(groups, ["digest", "n_shingles"]).where("id != vertex").select("id", "vertex")

    per = Window.partitionBy("signature")
    signed = texts.where("id IS NOT NULL").mapInArrow(_sign(common), "signature long, id long")
    # Copies share many signatures with the same holders: one for each group of holders is enough.
    several = signed.withColumns({
        "low": F.min("id").over(per), "high": F.max("id").over(per), "holders": F.bit_xor(F.xxhash64("id")).over(per),
    }).where("low < high").select(F.col("holders").alias("signature"), "id").distinct()
    shared = stage(several.join(copies.distinct(), "id", "left").select(
        "signature", F.coalesce("vertex", "id").alias("id")).distinct(), "signatures")
    weighted = stage(_with_weights(shared), "weights")
    wanted = small_side(stage(shared.select("id").distinct(), "wanted"))
    sketches = stage(described.select("id", "n_shingles", "parity").join(wanted, "id", "left_semi"), "sketches")

    linked = None
    for links in _links(weighted, sketches, texts):
        linked = links if linked is None else linked.unionByName(links)
    merged = stage(connected_components(None, linked).where("id != component"), "components")
    of_copies = copies.join(merged.withColumnRenamed("id", "vertex"), "vertex", "left").select(
        "id", F.coalesce("component", "vertex").alias("component"))
    component = of_copies.unionByName(merged).groupBy("id").agg(F.min("component").alias("component"))
    return described.select("id", "n_shingles").join(component, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
