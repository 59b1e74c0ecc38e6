"""SentencePiece tokens of merge-type vocabularies, from an agenda of adjacent symbol pairs.

A word starts as its characters. The adjacent pair whose joined text has the
best score in the vocabulary is merged first, the leftmost of equals, until no
pair joins to a piece. No piece of such a vocabulary runs from one word into
the next, so each distinct word is worked out once per batch: short words
together in arrays, one merge of every word at a time, and long ones singly
with a heap. Every new word is then checked against the sentencepiece library
in one call per batch; where they differ, the library's tokens count.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.packed_tokens import Remembered, id_lists, packed, text_slices

SPACE = "▁"  # stands for a space in pieces
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
SHORT = 24
REMEMBERED_CHARS = 1 << 22
SLICE_CHARS = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Agenda:
    """The vocabulary's pieces by text, and the merges they allow."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(self.library.get_piece_size()) if not (
            self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.pieces = {self.library.id_to_piece(i): (self.library.get_score(i), i) for i in usable}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.power = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(255, _BASE)]))
        hashes = np.array([self._hash(p) for p in self.pieces], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.scores = np.array([s for s, _ in self.pieces.values()])[order]
        self.ids = np.array([i for _, i in self.pieces.values()])[order]

    def _hash(self, text: str) -> int:
        value = 0
        for c in text:
            value = (value * int(_BASE) + ord(c) + 1) & (1 << 64) - 1
        return value

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def _pair_scores(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        at, known = self._find(left * self.power[np.minimum(length, 255)] + right)
        return np.where(known & (length > 0), self.scores[at], -np.inf)

    def short_words(self, words: list[str]) -> list[bytes]:
        """Tokens of words with the same number of characters; the top pair of every word is merged at once.

        Column i is the symbol that starts at character i; column n stands
        for both ends and joins with nothing.
        """
        n = len(words[0])
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, n)
        value = np.zeros((len(words), n + 1), dtype=np.uint64)
        value[:, :n] = text.astype(np.uint64) + np.uint64(1)
        length = np.ones((len(words), n + 1), dtype=np.int64)
        length[:, n] = 0
        after = np.tile(np.append(np.arange(1, n + 1), n), (len(words), 1))
        before = np.tile(np.append(np.append(n, np.arange(n - 1)), n), (len(words), 1))
        best = np.full((len(words), n + 1), -np.inf)
        best[:, :n] = self._pair_scores(value[:, :n], value[:, 1:], length[:, 1:])
        row = np.arange(len(words))
        while len(row):
            top = np.argmax(best[row], axis=1)
            more = best[row, top] > -np.inf
            row, top = row[more], top[more]
            gone = after[row, top]
            joined = value[row, top] * self.power[length[row, gone]] + value[row, gone]
            value[row, top] = joined
            length[row, top] += length[row, gone]
            length[row, gone] = 0
            best[row, gone] = -np.inf
            next_, last = after[row, gone], before[row, top]
            after[row, top], before[row, next_] = next_, top
            best[row, top] = self._pair_scores(joined, value[row, next_], length[row, next_])
            best[row, last] = np.where(last < n, self._pair_scores(value[row, last], joined, length[row, top]), -np.inf)
        at, known = self._find(value)
        here = length > 0
        ids = np.where(known, self.ids[at], -1)[here].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(here.sum(1))).tolist()
        out = [ids[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero((here & ~known).any(1)).tolist():
            starts = np.flatnonzero(here[i]).tolist()
            out[i] = packed(chain.from_iterable([p] if p >= 0 else self._unknown(words[i][s]) for p, s in zip(
                np.frombuffer(out[i], np.int32).tolist(), starts)))
        return out

    def _unknown(self, character: str) -> list[int]:
        return [self.bytes[b] for b in character.encode("utf-8", "surrogatepass")]

    def long_word(self, word: str) -> bytes:
        symbols: list[str] = list(word)
        before, after = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
        heap: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (found := self.pieces.get(symbols[i] + symbols[j])):
                heapq.heappush(heap, (-found[0], i, j, symbols[i] + symbols[j]))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while heap:
            _, i, j, joined = heapq.heappop(heap)
            if not symbols[i] or not symbols[j] or after[i] != j or symbols[i] + symbols[j] != joined:
                continue
            symbols[i], symbols[j] = joined, ""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return packed(chain.from_iterable(
            [self.pieces[s][1]] if s in self.pieces else self._unknown(s) for s in symbols if s))

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        found: dict[str, bytes] = {}
        by_length: dict[int, list[str]] = {}
        for w in words:
            if len(w) > SHORT:
                found[w] = self.long_word(w)
            else:
                by_length.setdefault(len(w), []).append(w)
        for same in by_length.values():
            found.update(zip(same, self.short_words(same)))
        return found

    def checked(self, words: list[str]) -> dict[str, bytes]:
        """Tokens of words that start with the space sign, as the library has them."""
        found = self.encode_words(words)
        right = self.library.encode([w[1:] for w in words], num_threads=1)
        if packed(chain.from_iterable(right)) != b"".join(map(found.__getitem__, words)):
            found.update((w, packed(ids)) for w, ids in zip(words, right) if len(w) > 1)
        return found


def _encode(model: bytes, end: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        agenda = Agenda(model)
        last = [packed([agenda.library.eos_id()])] if end else []
        known = Remembered(REMEMBERED_CHARS)
        for batch in batches:
            for keys, texts in text_slices(batch, SLICE_CHARS):
                parts = [WORD.findall(agenda.library.normalize(t)) if t else [] for t in texts]
                known.make_room()
                new = set(chain.from_iterable(parts)) - known.keys()
                known.learn(agenda.checked([w for w in new if w[0] == SPACE]))
                known.learn(agenda.encode_words([w for w in new if w[0] != SPACE]))
                yield id_lists(keys, [b"".join(chain(map(known.__getitem__, p), last)) for p in parts])
        pa.default_memory_pool().release_unused()  # a worker lives on and would keep it during the next task
    return run


class Surfaces:
    """The text that each token adds to what it stands in, and the text of a whole list of tokens.

    Tokens of single bytes are joined as bytes, which may only make up whole
    characters. Lists with others, with an unknown token, with a control token
    before the end or with a start that is a mere space are left to the library.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        alone = library.decode([[i] for i in every], num_threads=1)
        inner = [b"" if library.is_control(i) else bytes([int(library.id_to_piece(i)[3:-1], 16)]) if library.is_byte(i)
                 else library.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        self.control = np.array([library.is_control(i) for i in every])
        unknown = np.array([library.is_unknown(i) for i in every])
        # A token that starts a text may lose its space.
        plain = [library.is_byte(i) or bool(s.strip()) and s.encode() in (t, t[1:]) for i, s, t in zip(every, alone, inner)]
        self.odd = np.concatenate([unknown, ~np.array(plain) | unknown | self.control])
        self.text = pa.array(inner + [t if library.is_byte(i) else s.encode() for i, s, t in zip(every, alone, inner)], pa.binary())

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of tokens; a null list counts as empty."""
        ends = np.cumsum(np.append(0, lists.value_lengths().fill_null(0).to_numpy()))
        at = lists.flatten().to_numpy().astype(np.int64)
        if len(at) and not 0 <= at.min() <= at.max() < len(self.control):
            raise IndexError("token id is out of range")
        filled = ends[1:] > ends[:-1]
        early = self.control[at]
        early[ends[1:][filled] - 1] = False
        at[ends[:-1][filled]] += len(self.control)
        odd = np.append(0, np.cumsum(self.odd[at] | early))
        left = np.flatnonzero(odd[ends[1:]] > odd[ends[:-1]]).tolist()
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.text.take(pa.array(at))), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts, left = [""] * len(lists), np.flatnonzero(filled).tolist()
        if left:
            texts = texts if isinstance(texts, list) else texts.to_pylist()
            for i in left:
                texts[i] = self.library.decode(lists[i].as_py())
        return pa.array(texts, pa.string())


def _decode(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = Surfaces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, surfaces.decode(part.column(1))], ["id", "ids", "text"])
    return run


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 end: bool = True) -> DataFrame:
    """(id, ids array<int>): the tokens of each whole text, with the end token last if ``end``.

    A null text counts as empty. Every row is returned, repeated ones and
    rows without an id too; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_encode(model, end), f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>") \
        .withColumnRenamed("id", id_col)


def decode_tokens(tokens: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, text): the text that each row's ``ids`` stand for."""
    rows = tokens.select(F.col(id_col).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_decode(model), f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_col)
