"""Phrase fingerprints against a direct statement of the phrase rule, and next texts across partitions."""

from __future__ import annotations

import hashlib

from bidscope.llm.phrase_fingerprint import cut_phrases, fingerprints, likeness, neighbour_likeness
from corpus_fixtures import docs, rng


def phrases(words):
    known, start, ends = set(), 0, []
    for end in range(1, len(words) + 1):
        if tuple(words[start:end]) not in known:
            known.add(tuple(words[start:end]))
            ends.append(end)
            start = end
    return ends


def test_phrases(rng):
    for _ in range(500):
        words = [rng.randrange(4) for _ in range(rng.randrange(70))]
        assert cut_phrases(words) == phrases(words)


def test_every_row_meets_the_next(docs, spark, rng):
    words = [f"word{k}" for k in range(300)]
    texts = {i * 3 - 20: " ".join(rng.choices(words, k=rng.randrange(400))) for i in range(150)}
    texts.update({1000: None, 1001: "", 1002: "é🙂" * 3000, 1003: "é🙂" * 3000})
    frame = docs(list(texts.items())).selectExpr("*", "'x' AS part", "'y' AS fingerprint").repartition(5)
    got = {r.doc_id: r for r in neighbour_likeness(frame).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got, reverse=True) == order
    for here, after in zip(order, order[1:] + order[:1]):
        text, following, row = texts[here] or "", texts[after] or "", got[here]
        n = len(text)
        edited = text[:n - n // 2] + following[:n // 2]
        assert (row.n_chars, row.edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        assert (row.fingerprint == got[after].fingerprint) >= (text == following)
    assert got[1003].near_next == 1.0


def test_few_rows(docs):
    assert neighbour_likeness(docs([])).count() == 0
    only = neighbour_likeness(docs(["abcd"])).first()
    assert only.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and only.near_next == 1.0


def test_copies_are_nearer_than_strangers(rng):
    base = rng.choices([f"w{k}" for k in range(500)], k=600)
    near = base[:300] + ["changed"] + base[301:]
    other = rng.choices([f"v{k}" for k in range(500)], k=600)
    unspaced = ["".join(chr(0x4E00 + rng.randrange(400)) for _ in range(4000))] * 2
    prints = fingerprints([" ".join(t) for t in (base, near, other)] + [unspaced[0], unspaced[1][:3990]])
    assert likeness(prints[:1], prints[1:2]) > 0.8 and likeness(prints[:1], prints[2:3]) < 0.1
    assert likeness(prints[3:4], prints[4:]) > 0.9
