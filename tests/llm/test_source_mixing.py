"""Raked margins against their targets, and samples against the fitted weights."""

from __future__ import annotations

import pytest

from bidscope.llm.source_mixing import mix_sources, rake, token_count
from corpus_fixtures import docs, rng


def shares(rows, key, value):
    total = sum(r[value] for r in rows)
    return {k: sum(r[value] for r in rows if r[key] == k) / total for k in {r[key] for r in rows}}


def test_margins_reach_their_targets(spark):
    cells = spark.createDataFrame(
        [(s, lang, t, 1000 * (1 + i + 2 * j + k * 3)) for i, s in enumerate("abc") for j, lang in enumerate(["en", None])
         for k, t in enumerate("xy")], "source string, lang string, topic string, tokens long")
    targets = {"source": {"a": 0.3, "b": 0.3, "c": 0.4}, "lang": {"en": 0.45, None: 0.55}, "topic": {"x": 0.4, "y": 0.6}}
    tables = {m: spark.createDataFrame(list(t.items()), f"{m} string, share double") for m, t in targets.items()}
    rows = rake(cells, tables, keep=0.3, tolerance=1e-4).collect()
    assert all(r.fitted <= r.tokens for r in rows)
    for margin, target in targets.items():
        assert shares(rows, margin, "fitted") == pytest.approx(target, abs=0.002)


def test_sample_follows_the_weights(docs, rng):
    n = 4000
    source = ["big" if i % 3 else f"s{i % 7}" for i in range(n)]
    frame = docs([" ".join(["w"] * rng.randrange(1, 60)) + (" a | b" if i % 5 == 0 else "") for i in range(n)],
                 lang=["en" if i % 4 else "de" for i in range(n)], source=source).selectExpr("*", "'old' AS topic")
    kept = mix_sources(frame, keep=0.5)
    rows = kept.collect()
    assert kept.columns == [*frame.columns[:-1], "topic", "tokens", "probability"]
    assert sum(r.tokens for r in rows) / frame.select(token_count("text").alias("n")).groupBy().sum().first()[0] == pytest.approx(0.5, abs=0.04)
    assert shares(rows, "source", "tokens")["big"] < 2 / 3
    assert {r.doc_id for r in rows} == {r.doc_id for r in mix_sources(frame, keep=0.5).collect()}


def test_odd_rows(docs, spark):
    frame = docs([None, "", "one", "one"], lang=[None, "en", "en", None], source=[None, None, "a", "a"])
    assert mix_sources(frame, keep=1.0).count() == 4
    assert mix_sources(docs([])).count() == 0


def test_fitting_equals_plain_arithmetic_and_warns_if_unfinished(spark):
    tokens = {(s, t): 1000.0 * (1 + i + 3 * k) for i, s in enumerate("ab") for k, t in enumerate("xy")}
    cells = spark.createDataFrame([(*c, int(n)) for c, n in tokens.items()], "source string, topic string, tokens long")
    targets = {"source": {"a": 0.5, "b": 0.5}, "topic": {"x": 0.4, "y": 0.6}}
    fitted = {c: 0.2 * n for c, n in tokens.items()}
    for _ in range(3):
        for place, target in enumerate(targets.values()):
            now = {k: sum(n for c, n in fitted.items() if c[place] == k) for k in target}
            fitted = {c: min(tokens[c], n * target[c[place]] * 0.2 * sum(tokens.values()) / now[c[place]]) for c, n in fitted.items()}
    tables = {m: spark.createDataFrame(list(t.items()), f"{m} string, share double") for m, t in targets.items()}
    with pytest.warns(UserWarning, match="still move"):
        got = {(r.source, r.topic): r.fitted for r in rake(cells, tables, keep=0.2, tolerance=0.0, rounds=3).collect()}
    assert got == pytest.approx(fitted)
