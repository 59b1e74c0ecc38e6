"""Fill-in-the-middle texts: each document cut at two unit boundaries and put in an order that ends with its middle.

A unit is a run of letters A-Z and a-z or any other single character. Every
character falls in a class that tells whether a unit ends after it; a wavelet
matrix over the classes of many texts answers how many units end before any
place by adding the ranks of two classes, and bisection on these counts finds
the two cuts of all texts at once. No unit is ever listed.

Cuts and forms depend on a seed and the document's id alone, so a repeated run
gives the same texts. A text that already holds a mark is never cut, so that
the original can always be rebuilt from the output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.packed_tokens import text_slices

OTHER, INSIDE, LAST = range(3)  # not a letter; a letter before another one; the last letter of a run
CLASS_BITS = 2


@dataclass(frozen=True)
class Forms:
    """Marks of prefix, suffix and middle, and how often (in percent) each form is used.

    ``cut_percent`` of the texts are cut; of these, ``suffix_first_percent``
    start with their suffix (form ``spm``) and the others with their prefix
    (form ``psm``).
    """

    marks: Sequence[str] = ("<P>", "<S>", "<M>")
    cut_percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1


class WaveletMatrix:
    """How often each class occurs before any place of a sequence.

    One level for each bit of the class numbers, highest first: it holds the
    running count of ones, and the next level has the same elements with all
    zeros of this bit before all ones.
    """

    def __init__(self, classes: np.ndarray, bits: int = CLASS_BITS):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            self.levels.append((bit, len(classes) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones, dtype=np.int64)])))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, which: int, before: np.ndarray) -> np.ndarray:
        """The number of elements of class ``which`` in front of each place."""
        low, high = np.zeros_like(before), before
        for bit, zeros, ones in self.levels:
            if which >> bit & 1:
                low, high = zeros + ones[low], zeros + ones[high]
            else:
                low, high = low - ones[low], high - ones[high]
        return high - low


class Units:
    """Unit boundaries of some texts, counted by ranks."""

    def __init__(self, texts: list[str]):
        points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = ((points | 32) >= ord("a")) & ((points | 32) <= ord("z"))
        classes = np.where(letter, np.where(np.append(letter[1:], False), INSIDE, LAST), OTHER)
        self.matrix = WaveletMatrix(classes.astype(np.uint8))
        self.length = np.array([len(t) for t in texts], dtype=np.int64)
        self.start = np.cumsum(self.length + 1) - self.length - 1
        self.count = self.ended(self.start + self.length) - self.ended(self.start)

    def ended(self, before: np.ndarray) -> np.ndarray:
        """How many units end before each place of the joined texts."""
        return self.matrix.rank(OTHER, before) + self.matrix.rank(LAST, before)

    def place(self, units: np.ndarray) -> np.ndarray:
        """The number of characters that the first ``units`` units of each text take."""
        wanted = self.ended(self.start) + units
        low, high = self.start.copy(), self.start + self.length
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.ended(middle) >= wanted
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low - self.start


def _draws(seed: int, keys: list[object]) -> np.ndarray:
    """Four 32-bit numbers for each key, from the hash of the seed and the key in decimal (null: nothing)."""
    hashes = (hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).digest()[:16] for k in keys)
    return np.frombuffer(b"".join(hashes), dtype=">u4").reshape(-1, 4).astype(np.int64)


_FIELDS = "output string, form string, units long, prefix_chars long, middle_chars long"


def _rearrange(forms: Forms) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    before, behind, between = forms.marks

    def one(text: str, start: int, end: int, cut: int, order: int) -> tuple[str, str, int | None, int | None]:
        if not text or cut % 100 >= forms.cut_percent or any(m in text for m in forms.marks):
            return text, "plain", None, None
        prefix, middle, suffix = before + text[:start], between + text[start:end], behind + text[end:]
        if order % 100 < forms.suffix_first_percent:
            return suffix + prefix + middle, "spm", start, end - start
        return prefix + suffix + middle, "psm", start, end - start

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in text_slices(batch):
                units, draws = Units(texts), _draws(forms.seed, keys.to_pylist())
                cuts = np.sort(draws[:, :2] % (units.count + 1)[:, None], axis=1)
                start, end = units.place(cuts[:, 0]), units.place(cuts[:, 1])
                rows = [one(*r) for r in zip(texts, start.tolist(), end.tolist(), draws[:, 2].tolist(), draws[:, 3].tolist())]
                output, form, prefix, middle = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(output, pa.string()), pa.array(form, pa.string()), pa.array(units.count, pa.int64()),
                     pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())],
                    ["id", "output", "form", "units", "prefix_chars", "middle_chars"])
    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", forms: Forms = Forms()) -> DataFrame:
    """(id, output, form, units, prefix_chars, middle_chars): every text in its training form.

    ``form`` is ``psm`` or ``spm`` for a text that was cut, else ``plain``,
    with the text as it was and null lengths. A null text counts as empty and
    is plain. Rows with the same id (or none) are cut by the same draws;
    every row is returned, repeated ones too. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_rearrange(forms), f"id {texts.schema['id'].dataType.simpleString()}, {_FIELDS}") \
        .withColumnRenamed("id", id_col)


def original_text(output: str = "output", form: str = "form", forms: Forms = Forms()) -> Column:
    """The text that an output and its form were made from."""
    before, behind, between = forms.marks
    part = lambda mark, until: F.substring_index(F.substring_index(output, mark, -1), until, 1)
    middle = F.substring_index(output, between, -1)
    return F.when(F.col(form) == "psm", F.concat(part(before, behind), middle, part(behind, between))) \
        .when(F.col(form) == "spm", F.concat(part(before, between), middle, part(behind, before))).otherwise(F.col(output))
