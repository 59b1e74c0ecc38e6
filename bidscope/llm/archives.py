"""Web archives in Zstandard: one frame per record, the dictionary in a leading skippable frame.

Writing goes through Spark's own text writer, so archives land, complete or
not at all, on any storage Spark reaches. That writer ends each row with a
separator; every row therefore ends in a skippable frame of one byte whose
byte is the separator. Reading takes the files as Spark's ``binaryFile`` source
gives them, loads the dictionary, decodes frame by frame with bounded memory
and checks each record's version, headers and lengths.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.staging import stage

DICTIONARY_FRAME = 0x184D2A5D
PADDING = struct.pack("<II", 0x184D2A50, 1)  # the frame's one byte is the row separator
DICTIONARY_BYTES = 1 << 15
SAMPLE_BYTES = 1 << 21
LEVEL = 3
SHARED_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
ID_URN = "urn:page:"

RECORD_FIELDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary, problem string")


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                 shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): which pages repeat the payload of another.

    Of equal payloads of at least ``shared_bytes`` bytes the page with the
    largest id holds the payload and the others refer to it. A null body is
    an empty payload.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(body_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = stage(rows.where(F.octet_length("payload") >= shared_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    return rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", F.when(
        F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{ID_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{ID_URN}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frames of one archive; its dictionary comes from the first ``SAMPLE_BYTES`` of its records."""
    waiting: list[bytes] = []
    size, packer = 0, None

    def start() -> tuple[zstandard.ZstdCompressor, list[bytes]]:
        try:
            words = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:1 << 16] for r in waiting])
        except zstandard.ZstdError:  # too few records to learn from: an archive without a dictionary
            return zstandard.ZstdCompressor(LEVEL), []
        data = words.as_bytes()
        return zstandard.ZstdCompressor(LEVEL, dict_data=words), [struct.pack("<II", DICTIONARY_FRAME, len(data)) + data]

    def rows(frames: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f + PADDING for f in frames], pa.binary())], ["frame"])

    for batch in batches:
        for row in range(batch.num_rows):
            waiting.append(_record(*(column[row].as_py() for column in batch.columns)))
            size += len(waiting[-1])
            if size >= SAMPLE_BYTES:
                first: list[bytes] = []
                if packer is None:
                    packer, first = start()
                yield rows(first + [packer.compress(r) for r in waiting])
                waiting, size = [], 0
    if waiting:
        first = []
        if packer is None:
            packer, first = start()
        yield rows(first + [packer.compress(r) for r in waiting])


def write_archives(records: DataFrame, path: str) -> None:
    """One archive per partition of ``records`` (as ``plan_records`` gives them) in the new folder ``path``."""
    frames = records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(_compress, "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", "\n").option(
        "maxRecordsPerFile", 0).text(path)


def _frames(content: memoryview) -> Iterator[bytes]:
    """The decoded data frames of an archive, in order."""
    at, unpacker = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        magic, length = struct.unpack_from("<II", content, at) if at + 8 <= len(content) else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at == 0 and magic == DICTIONARY_FRAME:
                words = bytes(content[8:8 + length])
                if words[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may itself be compressed
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            at += 8 + length
            continue
        frame, parts, step = unpacker.decompressobj(), [], 1 << 14
        while not frame.eof:
            piece = content[at:at + step]
            if not piece:
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
            step *= 2
        yield b"".join(parts)


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(ID_URN)
    return int(number) if number.lstrip("-").isdigit() else None


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict[str, object]:
    """One record's fields, with ``problem`` naming the first rule it breaks (null: none)."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    block = rest[:int(length)] if length.isdigit() else b""
    http, http_gap, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    stated = _fields(http).get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    problem = None
    if not head.startswith(b"WARC/1."):
        problem = "no version line"
    elif not gap or not length.isdigit():
        problem = "no content length"
    elif missing := [f for f in ("warc-type", "warc-record-id", "warc-date") if f not in fields]:
        problem = f"no {missing[0]}"
    elif len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        problem = "the block's length differs from the content length"
    elif kind in ("response", "revisit") and (not http_gap or not stated.isdigit()):
        problem = "no payload length"
    elif kind == "response" and len(payload) != int(stated):
        problem = "the payload's length differs from the stated one"
    return {"page_id": _page_id(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": _page_id(fields.get("warc-refers-to")), "payload_bytes": int(stated) if stated.isdigit() else None,
            "payload_digest": digest or None, "payload": payload if kind == "response" else None, "problem": problem}


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]

    def rows(records: list[dict[str, object]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], k) for n, k in zip(names, kinds)], names)

    for batch in batches:
        for content in batch.column(0):
            held, size = [], 0
            try:
                for frame in _frames(memoryview(content.as_buffer() or b"")):
                    held.append(parse_record(frame))
                    size += len(frame)
                    if size >= SAMPLE_BYTES:
                        yield rows(held)
                        held, size = [], 0
            except (ValueError, zstandard.ZstdError) as e:
                held.append(dict.fromkeys(names) | {"problem": f"unreadable from here on: {e}"})
            yield rows(held)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a file or folder: ``RECORD_FIELDS``.

    A record that breaks a rule is returned with the rule in ``problem``; the
    rest of an archive that can't be decoded is one such row. An empty folder
    or file has no records.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!._]*").load(path)
    return files.select("content").mapInArrow(_unpack, RECORD_FIELDS)
