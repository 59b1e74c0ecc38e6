"""Jobs over the corpus tables against plain SQL and the libraries."""

from __future__ import annotations

import hashlib
import os
import zlib

import duckdb
from tokenizers import Tokenizer

from bidscope.llm import queries


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_middles_last_equal_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    got = queries.documents_with_middles_last(spark, sf001)
    want = con.execute(queries.DOCUMENTS_WITH_MIDDLES_LAST_SQL)
    assert got.columns == [c[0] for c in want.description]
    assert rows_of(got) == sorted(want.fetchall())


def test_word_tokens_equal_the_library(spark, sf001):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert rows_of(queries.document_word_tokens(spark, sf001)) == sorted(want)


def test_manifest_notices_exactly_the_changed_texts(spark, sf001):
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    got = queries.document_manifest(spark, sf001).collect()
    assert sorted(r.doc_id for r in got) == sorted(text) and len({r.root for r in got}) == 1
    for r in got:
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text[r.doc_id])
        assert r.verified == (r.folded_root == r.root) == (not changed)
