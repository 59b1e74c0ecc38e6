"""Tokens against the sentencepiece library, secrets against hand-worked cases, neighbours against brute force."""

from __future__ import annotations

import re
import time

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from bidscope.llm.pieces import Agenda, Surfaces, decode_tokens, encode_texts
from bidscope.llm.queries import piece_model
from bidscope.llm.secrets import find_secrets
from bidscope.llm.vector_search import search
from corpus_fixtures import docs, rng


def test_tokens_equal_the_library(docs, rng):
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choice(" abethionsé\n\t　🙂0Z▁") for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "the " * 20_000, "x" * 5000, "  " * 40, "<s> </s>"]
    tokens = encode_texts(docs(texts).selectExpr("*", "'a' AS ids", "'b' AS id"), model)
    for row in decode_tokens(tokens, model).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == ids and row.text == library.decode(ids)
    words = ["▁thin", "▁" + "ab" * 20, "▁é🙂", "▁▁▁the"]
    found = Agenda(model).encode_words(words)
    assert [np.frombuffer(found[w], np.int32).tolist() for w in words] == [library.encode(w[1:]) for w in words]


def test_only_odd_lists_of_tokens_are_left_to_the_library(rng):
    surfaces = Surfaces(piece_model())
    library = surfaces.library
    size = library.get_piece_size()
    single = [i for i in range(size) if library.is_byte(i)]
    spaces = [i for i in range(size) if not library.id_to_piece(i).strip("▁")]
    lists = [[rng.choice(pool) for _ in range(rng.randrange(6))] for pool in (
        range(size), single, [*spaces, library.eos_id(), library.unk_id(), size // 2]) for _ in range(500)]
    lists += [None, library.encode("é 🙂\n", add_eos=True)]
    for some in (lists[i:i + 7] for i in range(0, len(lists), 7)):
        assert surfaces.decode(pa.array(some, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) if x else "" for x in some]
    texts = ["The thin line, again and again.", "one\ntwo é🙂"]
    tokens = pa.array(library.encode(texts, add_eos=True), pa.list_(pa.int32()))
    surfaces.library = None
    assert surfaces.decode(tokens).to_pylist() == texts


def test_secrets(docs):
    # All credentials here are made up for this test.
    key, access = "aB3/" * 10, "AKIA" + "Q7" * 8
    texts = ["password: hunter2x", "password:token = abcdefghij", f"id {access} then {key} at https://s3.host/x", f"only {key} here",
             f"é🙂 {access}" + " " * 500 + key, "f" * 31 + " " + "0a" * 16, None, "", "TOKEN='abc' API-key", access + " https://a.b"]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs(texts).selectExpr("*", "1 AS spans")).collect()}
    assert got[0] == [("assign", 0, 18)] and got[1] == []
    assert [k for k, _, _ in got[2]] == ["access", "key", "endpoint"] and got[3] == []
    assert got[4] == [("access", 3, 23)] and got[5] == [("hex", 32, 64)]
    assert got[6] == got[7] == got[8] == [] and got[9] == [("access", 0, 20)]


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((1500, 12)) + 3 * rng.integers(0, 3, (1500, 1))
    data[200:600] = data[200]  # a third of the rows are copies
    rows = [(i, [float(x) for x in v], "a") for i, v in enumerate(data)]
    odd = [(3000, None, "b"), (3100, [0.0] * 12, "b"), (3200, [float("nan")] * 12, "b"), (3300, [None] * 12, "b"), (3400, [float("inf")] * 12, "b")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, list string")
    got = search(frame, F.col("vec_id") % 100 == 0).collect()
    assert len(got) == 150
    hits = 0
    for q in range(0, 1500, 100):
        apart = np.sqrt(((data - data[q]) ** 2).sum(1))
        best = sorted((apart[i], i) for i in range(1500) if i != q)[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(abs(s - apart[i]) < 1e-12 for _, i, s in own)
        hits += len({i for _, i, _ in own} & {i for _, i in best})
    assert hits >= 0.9 * 150
    assert search(frame.where("vec_id >= 3000"), F.lit(True)).count() == 0
    assert search(frame.where("vec_id < 4"), F.lit(True)).count() == 12


def test_base_spans_of_random_texts_equal_plain_patterns(docs, rng):
    # All credentials here are made up for this test.
    bits = ["password", "Token", "api_key", "secret", "=", ": ", '"', " ", "\n", "AKIA", "Q7" * 7, "0a" * 17, "abc", "é", "x.y-z", "_"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(500)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in find_secrets(docs(texts)).collect():
        text = texts[row.doc_id]
        want = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        want += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [tuple(s) for s in row.spans if s.kind in ("assign", "access", "hex")] == [(k, a, b) for a, _, k, b in sorted(want)]


def test_secrets_of_a_very_long_text_take_linear_time(docs):
    # The credential is made up for this test.
    pair = "AKIA" + "Q7" * 8 + " " + "aB3/" * 10 + " "
    start = time.monotonic()
    rows = find_secrets(docs([pair + "a." * 500_000, pair + "bucket.s3.amazonaws.com"] + ["", ""]).unionByName(docs([""]))).collect()
    assert time.monotonic() - start < 20 and len(rows) == 5
    assert [[s.kind for s in r.spans] for r in rows[:2]] == [["access", "key"], ["access", "key", "endpoint"]]
    assert find_secrets(docs([])).collect() == []


def test_neighbours_in_many_dimensions(spark):
    """Vectors of several column blocks, so that far candidates are given up on partial distances."""
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(20, 64))
    vectors = centres[draw.integers(0, 20, 3000)] + 0.5 * draw.normal(size=(3000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in search(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    found = 0
    for q in range(0, 3000, 100):
        distance = np.linalg.norm(vectors - vectors[q], axis=1)
        distance[q] = np.inf
        found += len(got[q] & set(np.argsort(distance)[:10].tolist()))
    assert found >= 0.9 * 300
