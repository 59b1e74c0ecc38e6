"""Sets of word shingles and their partition signatures.

Two sets are alike when their Jaccard similarity is at least 4/5; then they
differ in at most (|a| + |b|) / 9 elements. Sizes are covered by overlapping
bands so that two alike sets always share a band. Within a band whose largest
set has ``top`` elements, alike sets differ in at most k = 2 * top / 9 of
them, so of n > k parts of the feature domain at least n - k hold the same
elements of both: a hash of one part's elements is a signature that alike
sets share. Wider signatures join several parts, and are shared less by
chance: parts are grouped, at least one group has few unequal parts, and every
choice of the remaining parts of a group is a signature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np

from bidscope.llm.words import mix, slices, words_of

WORDS = 5
SLICE_BYTES = 1 << 20  # the sets and signatures of a slice take some sixty times its size


def _bands(largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest size of each band, from 4: smaller alike sets are equal."""
    low, high = [4], [8]
    while high[-1] < largest:
        at = 4 * (high[-1] + 1) // 5 + 1
        while 5 * (at - 1) // 4 > high[-1]:
            at -= 1
        low.append(at)
        high.append(2 * at)
    return np.array(low), np.array(high)


LOW, HIGH = _bands()


class Sets:
    """The distinct shingles of each text: those of text i are values[first[i]:first[i + 1]], in rising order."""

    def __init__(self, texts: list[bytes]):
        words = words_of(texts)
        hashes, count = words.hashes, np.diff(words.first)
        owner = np.repeat(np.arange(len(texts)), np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1)))
        starts = np.repeat(words.first[:-1], np.bincount(owner, minlength=len(texts)))
        at = starts + np.arange(len(owner)) - np.searchsorted(owner, owner)
        length = np.minimum(count, WORDS)[owner]
        values = length.astype(np.uint64)
        for i in range(WORDS):
            more = hashes[np.minimum(at + i, max(len(hashes) - 1, 0))] if len(hashes) else values
            values = np.where(i < length, mix(values + more), values)
        order = np.lexsort((values, owner))
        owner, values = owner[order], values[order]
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
        self.owner, self.values = owner[new], values[new]
        self.size = np.bincount(self.owner, minlength=len(texts))
        self.first = np.concatenate([[0], np.cumsum(self.size)])

    def digests(self) -> np.ndarray:
        """One hash for each whole set; equal for equal sets."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.values), dtype=np.uint64)])
        return mix(total[self.first[1:]] - total[self.first[:-1]] + self.size.astype(np.uint64))

    def by_band(self) -> Iterator[tuple[np.uint64, np.ndarray]]:
        """Each band of sizes with the places in ``values`` of its sets' shingles; sets below the first band are left out."""
        for band in range(int(np.searchsorted(HIGH, self.size.max(initial=0))) + 2):
            within = np.flatnonzero(((self.size >= LOW[band]) & (self.size <= HIGH[band]))[self.owner])
            if len(within):
                yield np.uint64(band), within

    def parities(self) -> list[bytes]:
        """A sketch of each set: whether an even or odd number of its shingles falls on each of 2 to 4 bits per shingle."""
        length = 64 << np.ceil(np.log2(np.maximum(self.size, 32) / 32)).astype(np.int64)
        end = np.cumsum(length)
        at = (end - length)[self.owner] + (mix(self.values) & (length[self.owner] - 1).astype(np.uint64)).astype(np.int64)
        odd = np.packbits(np.bincount(at, minlength=int(length.sum())) & 1 == 1, bitorder="little").tobytes()
        return [odd[(e - n) // 8:e // 8] for e, n in zip(end.tolist(), length.tolist())]


def parity_distance(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ: never more than the elements that only one of the sets has."""
    a, b = sorted((a, b), key=len)
    short, long = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    bits = 4 * len(b)
    while bits >= 8 * len(a):
        long = (long >> bits) ^ (long & ((1 << bits) - 1))
        bits //= 2
    return (short ^ long).bit_count()


def set_slices(texts: Iterable[str | None]) -> Iterator[tuple[int, Sets]]:
    for at, part in slices(texts, SLICE_BYTES):
        yield at, Sets(part)


def signatures(sets: Sets, chosen: np.ndarray, common: np.ndarray, loose: int = 0,
               width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) pairs of the chosen texts, so that two alike sets share at least one.

    The feature domain falls into groups of ``width`` parts. Alike sets have
    more than ``loose`` unequal parts in a few groups only; in the others
    some choice of ``width - loose`` parts holds the same elements of both,
    so every such choice is signed. Wider choices are shared less by chance but
    are more in number; by default a part alone is one. Shingles in ``common`` (sorted) are left
    out, which only brings sets closer and keeps a passage that many texts
    quote from becoming a signature. Choices without elements sign nothing;
    a set with so many of them that an alike set might agree in nothing else
    is also signed by its first elements, of which alike sets share one.
    """
    owners, signed = [], []
    scarce = np.zeros(len(sets.size), dtype=bool)
    place = np.minimum(np.searchsorted(common, sets.values), max(len(common) - 1, 0))
    usual = common[place] == sets.values if len(common) else np.zeros(len(sets.values), dtype=bool)
    for band in range(int(np.searchsorted(HIGH, sets.size.max(initial=0))) + 2):
        ids = np.flatnonzero(chosen & (sets.size >= LOW[band]) & (sets.size <= HIGH[band]))
        if not len(ids):
            continue
        uneven = int(2 * HIGH[band] // 9) // (loose + 1)
        groups = uneven + 1 + (uneven + 4) // 5
        row = np.full(len(sets.size), -1)
        row[ids] = np.arange(len(ids))
        row = row[sets.owner]
        kept = (row >= 0) & ~usual
        row, values = row[kept], mix(sets.values[kept])
        part = (mix(values + np.uint64(band)) >> np.uint64(32)) % np.uint64(groups * width)
        cell = row * (groups * width) + part.astype(np.int64)
        total = np.zeros(len(ids) * groups * width, dtype=np.uint64)
        np.add.at(total, cell, values)
        total = total.reshape(len(ids), groups, width)
        filled = total != 0
        whole = np.ones((len(ids), groups), dtype=bool)
        for k, choice in enumerate(combinations(range(width), width - loose)):
            some = filled[:, :, choice].any(2)
            whole &= some
            name = mix(np.arange(groups, dtype=np.uint64) + np.uint64((band << 48) + (k << 40)))
            named = mix(total[:, :, choice].sum(2, dtype=np.uint64) + name)
            owners.append(ids[np.nonzero(some)[0]])
            signed.append(named[some])
        scarce[ids] |= (~whole).sum(1) >= groups - uneven
    order = np.lexsort((sets.values, usual, sets.owner))
    rank = np.arange(len(order)) - sets.first[sets.owner]
    first = order[scarce[sets.owner] & (rank <= sets.size[sets.owner] // 5)]
    owners.append(sets.owner[first])
    signed.append(sets.values[first])
    return np.concatenate(owners), np.concatenate(signed)
