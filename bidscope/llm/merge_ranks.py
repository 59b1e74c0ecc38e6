"""Byte-pair tokens of vocabularies that mark word ends, from an array of the merge ranks of adjacent parts.

A word is held as an array of its parts, at first one for each byte, beside
the rank of the merge of each part with the next. The array is scanned for the
lowest rank, the leftmost of equals; the boundary between its two parts is
deleted, which moves the rest of the array up; and only the ranks on either
side of the new part are looked up again, until no part merges with the next.
Scanning so short an array is cheaper than keeping a queue, and words of the
same length are worked on together, one merge of each at a time. Words of more
than ``SHORT`` bytes use a heap of the same ranks.

No token of these vocabularies runs over a space, so each distinct stretch of
text between spaces is worked out once while it is remembered.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidscope.llm.packed_tokens import Remembered, id_lists, packed, text_slices

SHORT = 64
NO_MERGE = 1 << 30


class MergeRanks:
    """A vocabulary file's merges by rank, its tokens, and its rules for cutting texts into words."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        pairs = np.array([[self.ids[a], self.ids[b], self.ids[a + b]] for a, b in model["merges"]], dtype=np.int64)
        order = np.argsort(pairs[:, 0] << 32 | pairs[:, 1])
        self.pairs, self.ranks, self.joined = (pairs[:, 0] << 32 | pairs[:, 1])[order], order, pairs[:, 2][order]
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | special).items()}
        self.special = {t: packed([i]) for t, i in special.items()}
        self.marks = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.library = Tokenizer.from_str(definition)
        self.word = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of the merge of each pair of parts and the part that it makes; ``NO_MERGE`` if there is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_MERGE), self.joined[at]

    def first_parts(self, word: str) -> list[int]:
        return [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.end]]

    def short_words(self, words: list[str]) -> list[bytes]:
        """Packed tokens of words with the same number of bytes."""
        n, row = len(words[0]), np.arange(len(words))
        done: list[bytes] = [b""] * len(words)
        parts = np.array([self.first_parts(w) for w in words], dtype=np.int64)
        ranks, joined = (np.pad(x, ((0, 0), (0, 1)), constant_values=NO_MERGE)
                         for x in self.merges(parts[:, :-1], parts[:, 1:]))
        for n in range(n, 0, -1):
            lowest = ranks.argmin(1)
            more = ranks[np.arange(len(row)), lowest] < NO_MERGE
            for i, ids in zip(row[~more].tolist(), parts[~more].astype(np.int32)):
                done[i] = ids.tobytes()
            if not more.any():
                break
            row, lowest, parts, ranks, joined = (x[more] for x in (row, lowest, parts, ranks, joined))
            each = np.arange(len(row))
            parts[each, lowest] = joined[each, lowest]
            kept = np.arange(n) != lowest[:, None] + 1
            parts = parts[kept].reshape(-1, n - 1)
            kept = np.arange(n) != lowest[:, None]
            ranks, joined = ranks[kept].reshape(-1, n - 1), joined[kept].reshape(-1, n - 1)
            for at in (lowest - 1, lowest):
                beside = np.flatnonzero((at >= 0) & (at < n - 2))
                at = at[beside]
                ranks[beside, at], joined[beside, at] = self.merges(parts[beside, at], parts[beside, at + 1])
        return done

    def long_word(self, word: str) -> bytes:
        """The same for one word, in time that does not grow with the square of its length."""
        parts = self.first_parts(word)
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(places: list[int]) -> None:
            pairs = [(i, parts[i], parts[after[i]]) for i in places if i >= 0 and after[i] < n]
            if pairs:
                at, left, right = np.array(pairs, dtype=np.int64).T
                for i, a, b, rank, new in zip(*(x.tolist() for x in (at, left, right, *self.merges(left, right)))):
                    if rank < NO_MERGE:
                        heapq.heappush(queue, (rank, i, a, b, new))

        offer(list(range(n)))
        while queue:
            _, i, left, right, new = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = new, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            offer([before[i], i])
        return packed(p for p in parts if p >= 0)

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Packed tokens of words given as the letters that stand for their bytes."""
        found = {w: self.long_word(w) for w in words if len(w) > SHORT}
        by_length: dict[int, list[str]] = {}
        for w in words - found.keys():
            by_length.setdefault(len(w), []).append(w)
        for same in by_length.values():
            found.update(zip(same, self.short_words(same)))
        return found

    def words_of(self, stretch: str) -> list[str]:
        """Words of a text without spaces. The library's slower rules are needed only beyond printable ASCII."""
        if stretch.isascii() and stretch.isprintable():
            return self.word.findall(stretch.lower())
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(stretch))]

    def encode(self, texts: list[str], stretches: Remembered, words: Remembered) -> list[bytes]:
        """Packed tokens of each text; special tokens written out in a text count as such."""
        cut = [self.marks.sub(r" \g<0> ", t).replace("\n", " ").split(" ") for t in texts]
        stretches.make_room()
        words.make_room()
        new = {s: self.words_of(s) for s in set(chain.from_iterable(cut)) - stretches.keys() - self.special.keys()}
        words.learn(self.encode_words(set(chain.from_iterable(new.values())) - words.keys()))
        stretches.learn({s: b"".join(map(words.__getitem__, found)) for s, found in new.items()})
        stretches.update(self.special)
        return [b"".join(map(stretches.__getitem__, c)) for c in cut]


def _encode(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, stretches, words = MergeRanks(definition), Remembered(), Remembered()
        for batch in batches:
            for keys, texts in text_slices(batch):
                yield id_lists(keys, merges.encode(texts, stretches, words))
    return run


def _decode(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = MergeRanks(definition).tokens
        names = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column(1)
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
                named = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(named, " ")], ["id", "ids", "text"])
    return run


def read_definition(path: str) -> str:
    """The text of a vocabulary file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids array<int>): the tokens of each whole text, none added at its ends.

    A null text counts as empty and has no tokens. Every row is returned,
    repeated ones and rows without an id too; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_encode(definition), f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>") \
        .withColumnRenamed("id", id_col)


def decode_tokens(tokens: DataFrame, definition: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, text): the tokens of each row written out with spaces between them, word-end marks included.

    These vocabularies drop white space and letter case, so the original
    text cannot be had back. Null or empty ``ids`` give an empty text.
    """
    rows = tokens.select(F.col(id_col).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_decode(definition), f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_col)
