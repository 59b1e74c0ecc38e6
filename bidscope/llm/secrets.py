"""Secrets in texts: patterns that stand alone, and parts of a credential that only mean something together.

An assignment of a password or token, an access identifier and a long hex
string are reported wherever they are. A bare 40-character string, an
account's host name or a lone key name is too weak a sign by itself: these are
reported only when the parts that complete them lie in the same scope. A scope
is a stretch around an access identifier, so linking is an interval join of
each text's own candidates: sorted by position, every weak candidate looks up
the nearest identifier. Its work follows the number of candidates.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASCII_CASE = re.ASCII | re.IGNORECASE
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ASCII_CASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
# A host name starts where its characters do, so that each is looked at once.
ENDPOINT = re.compile(r"(?:https?|s3|ftp)://[A-Za-z0-9._:/-]+|(?<![A-Za-z0-9.-])[A-Za-z0-9.-]+\.amazonaws\.com\b", re.ASCII)

KINDS = ["assign", "access", "hex", "key", "endpoint"]
LEAST_VALUE = 8
SCOPE = 400

Span = tuple[int, int, str, int]  # start, position of the kind in KINDS, kind, end


def plain_spans(text: str) -> list[Span]:
    """Matches that count by themselves."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]


def linked_spans(text: str, access: list[tuple[int, int]], scope: int = SCOPE) -> list[Span]:
    """Keys within ``scope`` characters of an access identifier, and endpoints within it of such a key's identifier."""
    def nearest(start: int, end: int, among: list[tuple[int, int]]) -> tuple[int, int] | None:
        at = bisect_left(among, (start, end))
        gaps = [(max(a - end, start - b), (a, b)) for a, b in among[max(at - 1, 0):at + 1]]
        gap, found = min(gaps, default=(scope + 1, None))
        return found if gap <= scope else None

    if not access:
        return []
    out, complete = [], set()
    for m in KEY.finditer(text):
        if (owner := nearest(m.start(), m.end(), access)) and not (owner[0] < m.end() and m.start() < owner[1]):
            out.append((m.start(), 3, "key", m.end()))
            complete.add(owner)
    paired = sorted(complete)
    if paired:
        out += [(m.start(), 4, "endpoint", m.end()) for m in ENDPOINT.finditer(text)
                if nearest(m.start(), m.end(), paired)]
    return out


def _scan(scope: int):
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = plain_spans(text)
                found += linked_spans(text, sorted((a, b) for a, _, kind, b in found if kind == "access"), scope)
                rows.append([{"kind": kind, "start": a, "end": b} for a, _, kind, b in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["id", "spans"])
    return run


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """(id, spans): every secret of each whole text as (kind, start, end) in code points, end exclusive.

    Spans are ordered by start, then kind; matches of one kind do not overlap.
    A null or empty text has none. Every row is returned; other columns are
    not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_scan(scope), f"id {kind}, spans array<struct<kind:string,start:long,end:long>>") \
        .withColumnRenamed("id", id_col)
