"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table from texts, or from (doc_id, text) pairs."""
    def make(texts, **columns):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        extra = [dict(zip(columns, values)) for values in zip(*columns.values())] or [{}] * len(rows)
        data = [(i, t, e.get("lang", "en"), e.get("source", "s"), len(t) if t else None) for (i, t), e in zip(rows, extra)]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
    return make
