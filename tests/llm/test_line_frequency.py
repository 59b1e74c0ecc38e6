"""Boilerplate lines per site against a plain count."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from bidscope.llm.line_frequency import drop_frequent_lines
from corpus_fixtures import docs, rng


def test_lines_of_a_site_are_dropped_only_there(docs, rng):
    texts, sites = [], []
    for i in range(300):
        lines = [f"line {rng.randrange(3000)}" for _ in range(rng.randrange(1, 6))] + ["", " read more "] * (i % 3 == 0)
        rng.shuffle(lines)
        texts.append("\n".join(lines))
        sites.append(["hot", "hot", None, "small"][i % 4] if i % 2 else "hot")
    distinct = {(site, tuple(dict.fromkeys(x.strip() for x in text.split("\n") if x.strip()))) for text, site in zip(texts, sites)}
    pages, totals = Counter(), Counter(site for site, _ in distinct)
    for site, lines in distinct:
        pages.update((site, line) for line in lines)
    gone = {k for k, n in pages.items() if n >= 5 and n > 0.05 * totals[k[0]]}
    assert gone
    got = {r.doc_id: r for r in drop_frequent_lines(docs(texts, source=sites), ratio=0.05).collect()}
    for i, (text, site) in enumerate(zip(texts, sites)):
        assert got[i].text == "\n".join(x for x in text.split("\n") if (site, x.strip()) not in gone)


def test_odd_rows(docs):
    texts = [None, "", "\n\n", "same", "same", "same", "same", "same\n", "x" * 300_000, "Same"]
    frame = docs(texts, source=["s"] * len(texts)).selectExpr("*", "'a' AS line", "'b' AS pages", "'c' AS site")
    rows = {r.doc_id: r for r in drop_frequent_lines(frame).collect()}
    assert [rows[i].text for i in range(10)] == texts
    assert drop_frequent_lines(frame).columns == frame.columns
    assert drop_frequent_lines(docs([])).count() == 0


def test_copies_of_a_page_are_one_page(docs):
    clean = "\n".join(" ".join(f"w{i}x{j}" for j in range(12)) for i in range(4))
    pages = [f"Read more\n{' '.join(f'p{i}q{j}' for j in range(30))}" for i in range(40)]
    spaced = [clean + "\n" * (i % 7) for i in range(200)]
    got = {r.doc_id: r.text for r in drop_frequent_lines(docs(spaced + pages)).collect()}
    assert [got[i] for i in range(200)] == spaced
    assert [got[200 + i] for i in range(40)] == [x.removeprefix("Read more\n") for x in pages]


def test_a_large_group_of_copies_leaves_one_document_with_its_text(spark, docs):
    clean = "\n".join(" ".join(f"w{i}x{j}" for j in range(12)) for i in range(4))
    pages = [" ".join(f"p{i}q{j}" for j in range(30)) for i in range(40)]
    kept = docs([clean] * 200 + pages)
    for step in (corpus_pipeline.drop_boilerplate, corpus_pipeline.keep_one_of_each):
        kept = step(spark, kept, "")
    assert sorted(r.text for r in kept.collect()) == sorted([clean, *pages])
