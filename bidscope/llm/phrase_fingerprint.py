"""Fingerprints of texts from their Lempel-Ziv phrases.

A text's words are cut into phrases, each the shortest run of words not seen as
a phrase before in the text. Texts that would help compress one another share
many phrases, so the share of common phrases is estimated from minimum hashes:
phrases fall into bins by hash, and each bin keeps eight bits of its smallest.
Long stretches without a space, as in Chinese, count as words of a few bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidscope.llm.staging import stage
from bidscope.llm.words import slices, span_hashes, words_of

BINS = 128
WORD_BYTES = 24
STEP = 500
_CHANCE = 1 / 255  # of equal bits in a bin of two unrelated sets


def cut_phrases(words: list[int]) -> list[int]:
    """Ends of the phrases in a text's words, which are numbered below 2**32; an unfinished last one is left out.

    ``tree`` has a node for each phrase, by the node of the phrase without
    its last word and that word.
    """
    ends: list[int] = []
    tree: dict[int, int] = {}
    find = tree.get
    node = 0
    for end, word in enumerate(words, 1):
        step = node | word
        node = find(step)
        if node is None:
            ends.append(end)
            tree[step] = len(ends) << 32
            node = 0
    return ends


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``BINS`` bytes for each text: 0 for a bin without phrases, else 1-255 from its smallest phrase hash."""
    out = np.zeros((len(texts), BINS), dtype=np.uint8)
    for at, part in slices(texts):
        words = words_of(part, WORD_BYTES)
        owner, starts, ends = [], [], []
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            stops = cut_phrases(np.unique(words.hashes[a:b], return_inverse=True)[1].tolist())
            owner.append(np.full(len(stops), i))
            cuts = np.array([0, *stops]) + a
            starts.append(cuts[:-1])
            ends.append(cuts[1:])
        hashes = span_hashes(words.hashes, np.concatenate(starts), np.concatenate(ends))
        spot = np.concatenate(owner) * BINS + (hashes >> np.uint64(57)).astype(np.int64)
        least = np.full(len(part) * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(least, spot, hashes & np.uint64((1 << 57) - 1))
        bits = np.where(least < np.uint64(1 << 57), least % np.uint64(255) + np.uint64(1), np.uint64(0))
        out[at:at + len(part)] = bits.reshape(-1, BINS)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of phrases in common for each pair of rows, 0 to 1; 1 for two texts without phrases."""
    some = np.count_nonzero(a | b, axis=1)
    equal = np.count_nonzero((a == b) & (a > 0), axis=1)
    rough = (equal / np.maximum(some, 1) - _CHANCE) / (1 - _CHANCE)
    return np.where(equal == some, 1.0, np.maximum(rough, 0.0))


def edit(text: str, following: str) -> str:
    """The last half of the characters replaced by the first as many of another text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


FIELDS = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_RESULT = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
          "near_edited double, near_next double"


def _rows(ids: list[int | None], texts: list[str], following: list[str], prints: np.ndarray,
          next_prints: np.ndarray) -> list[tuple]:
    edited = [edit(a, b) for a, b in zip(texts, following)]
    changed = fingerprints(edited)
    return list(zip(
        ids, map(len, texts), (hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited),
        (base64.b64encode(p).decode() for p in prints), (base64.b64encode(p).decode() for p in changed),
        likeness(prints, changed).tolist(), likeness(prints, next_prints).tolist()))


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of all rows but the partition's last; its first and last rows come along as ``edge``."""
    part = TaskContext.get().partitionId()
    names, kinds = [*FIELDS, "part", "edge", "text"], [*_KINDS, pa.int64(), pa.string(), pa.string()]
    ids: list[int | None] = []
    texts: list[str] = []
    prints = np.zeros((0, BINS), dtype=np.uint8)
    for batch in batches:
        for at in range(0, batch.num_rows, STEP):
            some = batch.slice(at, STEP)
            more = [t or "" for t in some.column(1).to_pylist()]
            edge = [] if texts else [(some.column(0)[0].as_py(), *[None] * 6, part, "first", more[0])]
            ids, texts = ids[-1:] + some.column(0).to_pylist(), texts[-1:] + more
            prints = np.concatenate([prints[-1:], fingerprints(more)])
            found = _rows(ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
            yield _batch(edge + [(*r, None, None, None) for r in found], names, kinds)
    if texts:
        yield _batch([(ids[-1], *[None] * 6, part, "last", texts[-1])], names, kinds)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, following = (c.to_pylist() for c in batch.columns)
        yield _batch(_rows(ids, texts, following, fingerprints(texts), fingerprints(following)), FIELDS, _KINDS)


def neighbour_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's fingerprint, and its likeness to an edited version of it and to the next text.

    The next text is that of the next smaller id (after the smallest: the
    largest); the edited version has the last half of its characters replaced
    by the first as many of the next text. Texts are sorted into ranges of
    ids, one shuffle of the table; where ranges meet, one row of each is
    matched afterwards. A null text counts as empty; rows without an id stand
    after all others, and rows with equal ids follow each other by text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange(F.desc_nulls_last("id")).sortWithinPartitions(F.desc_nulls_last("id"), "text")
    found = stage(ordered.mapInArrow(_neighbours, f"{_RESULT}, part long, edge string, text string"), "phrases")
    firsts = found.where("edge = 'first'").select("part", F.col("text").alias("following"))
    order = firsts.select("part", F.coalesce(
        F.lead("part").over(Window.orderBy("part")),
        F.min("part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    ).alias("next_part"))
    edges = found.where("edge = 'last'").select("id", "text", "part").join(order, "part").join(
        firsts.withColumnRenamed("part", "next_part"), "next_part").select("id", "text", "following")
    return found.where("edge IS NULL").select(*FIELDS).unionByName(edges.mapInArrow(_pairs, _RESULT)) \
        .withColumnRenamed("id", id_col)
