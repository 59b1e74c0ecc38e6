"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts are cut into slices of bounded size, so that memory does not follow the
size of an Arrow batch. Words are maximal runs of bytes other than space and
0x09-0x0D; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C13  # odd, so that its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    out = np.full(n, np.uint64(base & (1 << 64) - 1))
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each span, equal for equal contents wherever they stand."""
    n = len(values)
    weighted = powers(n)
    weighted *= values
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(weighted, out=total[1:])
    del weighted  # as large as all that follows
    return mix((total[ends] - total[starts]) * powers(n + 1, _INVERSE)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts in order; words of text i are first[i]:first[i + 1]."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words_of(texts: list[bytes], longest: int | None = None) -> Words:
    """Words of ``texts``; with ``longest``, those of more bytes are cut into words of that many."""
    raw = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    space = np.concatenate([[True], _IS_SPACE[raw]])
    change = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = change[0::2], change[1::2]
    if longest and len(starts) and (ends - starts).max() > longest:
        cuts = (ends - starts + longest - 1) // longest
        place = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        starts, ends = np.repeat(starts, cuts) + longest * place, np.repeat(ends, cuts)
        ends = np.minimum(starts + longest, ends)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(raw, starts, ends, span_hashes(_BYTE_VALUES[raw], starts, ends), np.searchsorted(starts, offsets))


def stems_of(words: Words, which: np.ndarray, letters: tuple[int, ...]) -> np.ndarray:
    """For each number of letters, hashes of that many first UTF-8 characters of the words at ``which``; 0 if they have no more."""
    starts, ends = words.starts[which], words.ends[which]
    characters = np.flatnonzero((words.raw & 0xC0) != 0x80)
    at = np.searchsorted(characters, starts)
    upto = np.concatenate([characters[np.minimum(at + n, len(characters) - 1)] for n in letters]) if len(starts) else starts
    starts, ends = (np.tile(x, len(letters)) for x in (starts, ends))
    hashes = span_hashes(_BYTE_VALUES[words.raw], starts, np.minimum(upto, ends)) if len(upto) else np.zeros(0, np.uint64)
    return np.where(upto < ends, hashes, np.uint64(0)).reshape(len(letters), -1)


def texts_in(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column one by one, so that no more of them are held than a slice needs."""
    return (text.as_py() for text in column)


def slices(texts: Iterable[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts in UTF-8 (null: empty) with the position of their first; over the limit only if one text is."""
    at, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > limit:
            yield at, held
            at, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield at, held
