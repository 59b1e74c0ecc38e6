"""Tokens of the vocabulary with word ends, against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidscope.llm.merge_ranks import SHORT, MergeRanks, decode_tokens, encode_texts, read_definition
from bidscope.llm.packed_tokens import Remembered, packed
from bidscope.llm.queries import WORD_VOCABULARY

ODD_TEXTS = [
    None, "", " ", "\n\t\r", "Hello  World's 2024 it'S they'll''ve", "a<|endoftext|>b <|startoftext|><|EndOfText|>",
    "\x1ca b\x1fb \x00", "é ́x ͅᾳ", "ΑΣ ΣΑ İİ ǅ", "你好" * 200, "🙂🙃" * 70, "9" * 300, "a　b\x85c d",
    "x" * (SHORT + 1), "ab" * 5000, "word " * 40_000,
]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


@pytest.fixture(scope="module")
def merges(definition) -> MergeRanks:
    return MergeRanks(definition)


def test_odd_texts_equal_the_library(spark, definition):
    library = Tokenizer.from_str(definition)
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (4, ODD_TEXTS[4], "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    decoded = decode_tokens(encode_texts(docs, definition), definition).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.doc_id, r.ids) for r in decoded), key=key) == sorted(want, key=key)
    assert all(r.text == library.decode(r.ids, skip_special_tokens=False) for r in decoded)


def test_an_empty_table_has_no_rows(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(docs, definition), definition).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("aeinrst '<|>LÉß你́ \n19"), max_size=90), min_size=1, max_size=4))
def test_random_texts_equal_the_library(merges, texts):
    want = [packed(e.ids) for e in merges.library.encode_batch(texts, add_special_tokens=False)]
    assert merges.encode(texts, Remembered(), Remembered()) == want
    assert merges.encode(texts, Remembered(limit=0), Remembered(limit=0)) == want


@settings(max_examples=100, deadline=None)
@given(st.text(st.sampled_from("aeinrsth"), min_size=1, max_size=SHORT))
def test_array_and_heap_agree(merges, word):
    assert merges.short_words([word]) == [merges.long_word(word)]
