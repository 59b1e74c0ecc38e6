"""Tokens of texts in Arrow batches: texts in slices of bounded size, words remembered within bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_CHARS = 1 << 20
REMEMBERED_CHARS = 1 << 21


def packed(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, np.int32).tobytes()


def text_slices(batch: pa.RecordBatch, limit: int = SLICE_CHARS) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids (column 0) and texts (column 1, null: empty) in runs of at most ``limit`` characters, or of one text."""
    at, held, size = 0, [], 0
    for i, text in enumerate(batch.column(1)):
        text = text.as_py() or ""
        if held and size + len(text) > limit:
            yield batch.column(0).slice(at, len(held)), held
            at, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield batch.column(0).slice(at, len(held)), held


def id_lists(keys: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    """(id, ids array<int>) of texts whose tokens are packed as 32-bit integers."""
    ends = np.cumsum([0, *map(len, texts)], dtype=np.int64) // 4
    values = pa.array(np.frombuffer(b"".join(texts), np.int32))
    return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["id", "ids"])


class Remembered(dict[str, bytes]):
    """Packed tokens of words met before; emptied when their characters pass a limit."""

    def __init__(self, limit: int = REMEMBERED_CHARS):
        super().__init__()
        self.limit, self.size = limit, 0

    def make_room(self) -> None:
        if self.size > self.limit:
            self.clear()
            self.size = 0

    def learn(self, found: dict[str, bytes]) -> None:
        self.update(found)
        self.size += sum(map(len, found))
