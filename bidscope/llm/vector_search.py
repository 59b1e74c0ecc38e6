"""Nearest vectors by an adaptive scan of dimensions within probed lists.

Vectors are rotated at random, so that any first dimensions hold a fair share
of a distance, and put into lists around centres. A query visits the lists with
the nearest centres. There the rotated columns are read block by block: after
each block a candidate whose partial distance is too large for it to be among
the nearest, by a test of chosen strictness, is given up. What remains is
measured exactly on the original vectors.

Lists are split into chunks of bounded size, and so are the queries that visit
a list, so equal or crowded vectors never meet in one task. Centres and the
number of visited lists are fitted on a bounded sample; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidscope.llm.staging import stage

SAMPLE = 8000
LISTS = 64
RECALL = 0.97
BLOCK = 16
STRICTNESS = 2.1
CHUNK = 4096
QUERY_CHUNK = 512


@dataclass
class Index:
    rotation: np.ndarray
    centres: np.ndarray
    probes: int


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def fit_index(vectors: DataFrame, k: int = 10, sample: int = SAMPLE, lists: int = LISTS, recall: float = RECALL) -> Index | None:
    """Centres from about ``sample`` vectors, and as many probes as ``recall`` takes among these; None without vectors."""
    n = vectors.count()
    if not n:
        return None
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = vectors.where(drawn <= sample / n).orderBy("vec_id").select("embedding").toPandas()["embedding"].to_list()
    rows = rows or [vectors.first()["embedding"]]
    x = np.unique(np.array(rows, dtype=np.float64), axis=0)
    rng = np.random.default_rng(7)
    rotation = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))[0]
    x = x @ rotation
    centres = x[rng.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(10):
        own = _squared(x, centres).argmin(1)
        for c in np.unique(own):
            centres[c] = x[own == c].mean(0)
    asked = rng.choice(len(x), min(300, len(x)), replace=False)
    apart = _squared(x[asked], x)
    apart[np.arange(len(asked)), asked] = np.inf
    near = np.argsort(apart, 1)[:, :k]
    to_centre = _squared(x, centres)
    place = np.argsort(np.argsort(to_centre[asked], 1), 1)
    needed = np.take_along_axis(place, to_centre.argmin(1)[near], 1)
    return Index(rotation, centres, int(np.quantile(needed, recall, method="higher")) + 1)


def _place(index: Index, probes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``probes`` nearest lists of each vector."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                apart = _squared(np.stack(frame["embedding"]).astype(np.float64) @ index.rotation, index.centres)
                frame["lists"] = list(np.argsort(apart, 1)[:, :probes].astype(np.int32))
                yield frame
    return run


def scan(queries: np.ndarray, rows: np.ndarray, k: int, rotation: np.ndarray) -> Iterator[np.ndarray]:
    """For each query the rows that may be among its ``k`` nearest, after the adaptive scan."""
    asked, data = queries @ rotation, np.ascontiguousarray((rows @ rotation).T)
    d = data.shape[0]
    first = min(len(rows), 4 * k)
    for q in asked:
        bound = np.partition(((data[:, :first].T - q) ** 2).sum(1), min(k, first) - 1)[min(k, first) - 1] if first >= k else np.inf
        left, partial = np.arange(len(rows)), np.zeros(len(rows))
        for at in range(0, d, BLOCK):
            upto = min(at + BLOCK, d)
            partial = partial + ((data[at:upto, left] - q[at:upto, None]) ** 2).sum(0)
            slack = 1.0 + 1e-9 if upto == d else (1 + STRICTNESS / np.sqrt(upto)) ** 2 * upto / d
            kept = partial <= bound * slack + 1e-12
            left, partial = left[kept], partial[kept]
        yield left


def _nearest(index: Index, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(block: pd.DataFrame) -> pd.DataFrame:
        asked, rows = block[block["asks"]], block[~block["asks"]]
        out = []
        if len(asked) and len(rows):
            ids, data = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
            order = np.argsort(ids)
            ids, data = ids[order], data[order]
            queries = np.stack(asked["embedding"]).astype(np.float64)
            for own, q, left in zip(asked["vec_id"], queries, scan(queries, data, k + 1, index.rotation)):
                left = left[ids[left] != own]
                score = np.sqrt(((data[left] - q) ** 2).sum(1))
                best = np.argsort(score, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids[left[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
            {"query_id": "int64", "vec_id": "int64"})
    return run


def usable(embedding: Column | str) -> Column:
    """True for vectors that are not null or zero and hold only finite numbers."""
    e = F.col(embedding) if isinstance(embedding, str) else embedding
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(e.isNotNull() & finite & F.exists(e, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, asks: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for every row of which ``asks`` is true.

    ``score`` is the Euclidean distance of the original vectors; equal ones
    are ordered by id. A row is not its own neighbour. Rows without an id and
    vectors that are null, zero or not finite take no part; all others must
    have one length. Of repeated ids one row counts.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"), asks.alias("asks"))
    kind = rows.schema["embedding"].dataType.simpleString()
    index = fit_index(rows, k)
    schema = f"vec_id long, embedding {kind}, asks boolean, lists array<int>"
    if index is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    placed = stage(rows.mapInPandas(_place(index, 1), schema).select("*", F.col("lists")[0].alias("list")), "lists")
    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    asking = placed.where("asks").select("vec_id", "embedding", "asks").mapInPandas(_place(index, index.probes), schema).select(
        "vec_id", "embedding", F.explode("lists").alias("list"))
    visits = placed.where("asks").count() * index.probes
    parts = max(1, -(-visits // (len(index.centres) * QUERY_CHUNK)))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    spot = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    left = asking.join(F.broadcast(sizes), "list").select(
        "list", spread(F.col("chunks")).alias("chunk"), spot(F.lit(parts)).alias("part"), "vec_id", "embedding", F.lit(True).alias("asks"))
    right = placed.join(F.broadcast(sizes), "list").select(
        "list", spot(F.col("chunks")).alias("chunk"), spread(F.lit(parts).cast("long")).alias("part"), "vec_id", "embedding",
        F.lit(False).alias("asks"))
    found = left.unionByName(right).groupBy("list", "chunk", "part").applyInPandas(
        _nearest(index, k), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
