"""Language of a text from piece probabilities, summed over all ways to cut its words into pieces.

The pieces are those of a given public vocabulary; each language has its own
probabilities for them. A word's likelihood is the sum over all segmentations
(a forward pass over its bytes), and the probabilities are fitted by
expectation maximisation on the same lattice. Distinct words of a slice of
text are worked out once, all of one length together; words of more than
``WORD_BYTES`` bytes, such as whole sentences of scripts without spaces, one at a
time with a forward state as long as the longest piece. For fitting, long
words are counted in parts of that many bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import slices, words_of

UNKNOWN = "und"
WORD_BYTES = 24
SLICE_BYTES = 1 << 22
SAMPLE_TEXTS = 3000
ROUNDS = 3
RARE = 1e-8  # probability of a byte that no piece covers

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] = _LOWER[97:123]
_FILTER_BITS = 22


class Vocabulary:
    """Pieces by a hash of their bytes; a space stands for the start of a word."""

    def __init__(self, pieces: list[str]):
        data = sorted({p.replace("▁", " ").lower().encode() for p in pieces})
        data = [p for p in data if p and b" " not in p[1:]]
        hashes = {self._hash(p): None for p in data}
        self.longest = max(map(len, data), default=1)
        self.hashes = np.sort(np.array(list(hashes), dtype=np.uint64))
        self.size = len(self.hashes)
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for b in piece:
            value = (value + int(_LOWER[b])) * int(_BASE) & (1 << 64) - 1
        return value

    def lattice(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, pieces) of every piece in words of one length, by rising end; single bytes always."""
        n = words.shape[1]
        hashes = np.zeros((n, len(words)), dtype=np.uint64)  # by start, of the bytes up to the current end
        every = np.arange(len(words))
        for end in range(1, n + 1):
            first = max(0, end - self.longest)
            hashes[first:end] = (hashes[first:end] + words[:, end - 1]) * _BASE
            for start in range(first, end):
                own = hashes[start]
                rows = np.flatnonzero(self.seen[own >> np.uint64(64 - _FILTER_BITS)])
                at = np.minimum(np.searchsorted(self.hashes, own[rows]), self.size - 1)
                known = self.hashes[at] == own[rows]
                rows, at = rows[known], at[known]
                if end - start == 1 and len(rows) < len(words):
                    pieces = np.full(len(words), self.size)
                    pieces[rows] = at
                    rows, at = every, pieces
                if len(rows):
                    yield start, end, rows, at


    def pieces_in(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ends, starts, pieces) of every piece in one word, by rising end; single bytes always."""
        hashes = np.zeros(len(word), dtype=np.uint64)
        found = []
        for length in range(1, min(self.longest, len(word)) + 1):
            hashes = (hashes[:len(word) - length + 1] + word[length - 1:]) * _BASE
            starts = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[starts]), self.size - 1)
            known = self.hashes[at] == hashes[starts]
            starts, at = starts[known], at[known]
            if length == 1:
                pieces = np.full(len(word), self.size)
                pieces[starts] = at
                starts, at = np.arange(len(word)), pieces
            found.append((starts + length, starts, at))
        ends, starts, pieces = map(np.concatenate, zip(*found))
        order = np.argsort(ends, kind="stable")
        return ends[order], starts[order], pieces[order]


@dataclass
class Model:
    languages: list[str]
    prior: np.ndarray
    chance: np.ndarray  # piece x language; the last piece is a byte of no piece


def distinct_words(texts: list[bytes], cut: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By length: words as byte values after a leading space, with the numbers, texts and counts of their uses.

    With ``cut``, words of more than ``WORD_BYTES`` bytes come in parts, of which only the first has the space.
    """
    words = words_of(texts, WORD_BYTES if cut else None)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    inside = np.append(False, words.starts[1:] == words.ends[:-1]) if len(owner) else np.zeros(0, bool)
    # Parts inside a word are as long as words with one byte less, and are kept apart from them.
    form = 2 * (words.ends - words.starts) + inside
    for f in np.unique(form):
        n, space = f // 2, 1 - f % 2
        same = np.flatnonzero(form == f)
        _, first, word = np.unique(words.hashes[same], return_index=True, return_inverse=True)
        data = np.full((len(first), n + space), _LOWER[32])
        data[:, space:] = _LOWER[words.raw[words.starts[same[first]][:, None] + np.arange(n)]]
        yield data, word, owner[same], np.bincount(word)


def _long_forward(vocabulary: Vocabulary, word: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Log-likelihood of one word of any length in each language."""
    ends, starts, pieces = vocabulary.pieces_in(word)
    upto = np.searchsorted(ends, np.arange(len(word) + 2)).tolist()
    state, ring = np.zeros((vocabulary.longest + 1, chance.shape[1])), vocabulary.longest + 1
    state[0], scale = 1.0, np.zeros(chance.shape[1])
    places = starts % ring
    for end in range(1, len(word) + 1):
        here = slice(upto[end], upto[end + 1])
        state[end % ring] = (state[places[here]] * chance[pieces[here]]).sum(0)
        if end % 16 == 0:  # long before the smallest likelihoods vanish
            now = state[end % ring].copy()
            state /= now
            scale += np.log(now)
    return np.log(state[len(word) % ring]) + scale


def _forward(vocabulary: Vocabulary, words: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word (row) in each language (column)."""
    if words.shape[1] > WORD_BYTES + 1:
        return np.array([_long_forward(vocabulary, w, chance) for w in words])
    total = np.zeros((words.shape[1] + 1, len(words), chance.shape[1]))
    total[0] = 1.0
    for start, end, rows, pieces in vocabulary.lattice(words):
        total[end][rows] += total[start][rows] * chance[pieces]
    return np.log(total[-1])


def _expected(vocabulary: Vocabulary, words: np.ndarray, count: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``count`` uses of each word, over all segmentations."""
    edges = list(vocabulary.lattice(words))
    ahead = np.zeros((words.shape[1] + 1, len(words)))
    behind = np.zeros_like(ahead)
    ahead[0] = behind[-1] = 1.0
    for start, end, rows, pieces in edges:
        ahead[end][rows] += ahead[start][rows] * chance[pieces]
    for start, end, rows, pieces in sorted(edges, key=lambda e: -e[0]):
        behind[start][rows] += behind[end][rows] * chance[pieces]
    used = np.zeros(vocabulary.size + 1)
    for start, end, rows, pieces in edges:
        share = ahead[start][rows] * chance[pieces] * behind[end][rows] / ahead[-1][rows]
        used += np.bincount(pieces, share * count[rows], len(used))
    return used


def fit(labelled: DataFrame, vocabulary: Vocabulary, sample_texts: int = SAMPLE_TEXTS, rounds: int = ROUNDS) -> Model:
    """Piece probabilities of every language in ``labelled`` (key, text, lang).

    About ``sample_texts`` texts of each language are used, those with the
    smallest hashes of ``key``: the model's size and fitting time do not grow
    with the table.
    """
    counts = {r["lang"]: r["count"] for r in labelled.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    languages = sorted(counts)
    model = Model(languages, np.array([counts[c] for c in languages], float), np.zeros((vocabulary.size + 1, len(languages))))
    if not languages:
        return model
    rate = F.create_map(*[F.lit(x) for c in languages for x in (c, min(1.0, sample_texts / counts[c]))])
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(F.col("lang").isNotNull() & (drawn < rate[F.col("lang")])).select("lang", "text").persist()
    model.chance[:] = 1.0 / (vocabulary.size + 1)
    for _ in range(rounds):
        used = sample.mapInArrow(_count_pieces(vocabulary, model), "lang int, piece int, used double")
        table = np.full(model.chance.shape, 0.01)
        for r in used.groupBy("lang", "piece").agg(F.sum("used").alias("used")).toLocalIterator():
            table[r["piece"], r["lang"]] += r["used"]
        table[-1] = 0.0
        model.chance = table / table.sum(0)
        model.chance[-1] = RARE
    sample.unpersist()
    return model


def _count_pieces(vocabulary: Vocabulary, model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros_like(model.chance)
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            texts = batch.column(1).to_pylist()
            for k, name in enumerate(model.languages):
                own = [texts[i] for i in np.flatnonzero(names == name)]
                for _, part in slices(own, SLICE_BYTES):
                    for words, _, _, count in distinct_words(part, cut=True):
                        used[:, k] += _expected(vocabulary, words, count, model.chance[:, k])
        piece, lang = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.int32()), pa.array(piece, pa.int32()), pa.array(used[piece, lang])], ["lang", "piece", "used"])
    return run


def posteriors(texts: list[bytes], vocabulary: Vocabulary, model: Model) -> np.ndarray:
    """Probability of each language (column) for each text (row)."""
    total = np.tile(np.log(model.prior / model.prior.sum()), (len(texts), 1))
    for words, word, owner, _ in distinct_words(texts):
        score = _forward(vocabulary, words, model.chance)
        for k in range(total.shape[1]):
            total[:, k] += np.bincount(owner, score[word, k], len(texts))
    total = np.exp(total - total.max(1, keepdims=True))
    return total / total.sum(1, keepdims=True)


def _predict(vocabulary: Vocabulary, model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages)
        for batch in batches:
            for at, part in slices(batch.column(1).to_pylist(), SLICE_BYTES):
                chance = posteriors(part, vocabulary, model)
                best = chance.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), batch.column(2).slice(at, len(part)),
                     pa.array(names[best]), pa.array(chance[np.arange(len(part)), best])],
                    ["id", "letters", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, vocabulary: Vocabulary, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for each whole text; ``score`` is the language's probability.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if the model knows no language. Other columns are not read.
    """
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), letters.alias("letters"))
    if model.languages:
        kind = texts.schema["id"].dataType.simpleString()
        found = texts.mapInArrow(_predict(vocabulary, model), f"id {kind}, letters boolean, lang_pred string, score double")
    else:
        found = texts.select("id", F.lit(False).alias("letters"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select(F.col("id").alias(id_col), F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias(
        "lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def fold(key: Column | str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(key) if isinstance(key, str) else key, F.lit("")).cast("string").cast("binary")), F.lit(folds))
