"""Near-duplicate components against all pairs compared one by one."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa

from bidscope.llm import shingle_join
from bidscope.llm.shingle_join import near_duplicates
from bidscope.llm.shingles import Sets, parity_distance
from corpus_fixtures import docs, rng


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_families_of_edited_copies(docs, rng):
    texts = []
    for size in (6, 12, 40, 90, 250):
        for _ in range(4):
            base = [f"w{rng.randrange(400)}" for _ in range(size)]
            texts += [" ".join(edited(rng, base, k % (2 + size // 20))) for k in range(9)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert found(near_duplicates(docs(rows))) == brute_force(rows)


def test_borderline_copies_and_a_passage_many_texts_quote(docs, rng):
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    passage = [f"p{k}" for k in range(60)]
    rows = [(i, " ".join(edited(rng, base, i % 6))) for i in range(70)]
    rows += [(100 + i, " ".join([f"q{rng.randrange(900)}" for _ in range(40 + i % 9)] + passage)) for i in range(70)]
    assert found(near_duplicates(docs(rows))) == brute_force(rows)


def test_pairs_of_much_edited_copies_grow_with_their_number(docs, rng, monkeypatch):
    """Copies far from their family's centre, cut ones among them, and a few that are alike to one another."""
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    texts = [edited(rng, base if i % 4 else base[:90], 4 + i % 11) for i in range(400)]
    texts += [edited(rng, t, 1) for t in texts[::20]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    compared = []
    hopeful = shingle_join._hopeful_pairs
    monkeypatch.setattr(shingle_join, "_hopeful_pairs", lambda pairs, s: compared.append(pairs.count()) or hopeful(pairs, s))
    assert found(near_duplicates(docs(rows))) == brute_force(rows)
    assert sum(compared) < 8 * len(rows)


def test_no_table_of_all_shingles_of_much_edited_copies(docs, rng, monkeypatch):
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    rows = [(i, " ".join(edited(rng, base, 4 + i % 11))) for i in range(300)]
    written = {}
    stage = shingle_join.stage

    def counted(df, name):
        table = stage(df, name)
        written[name] = max(written.get(name, 0), table.count())
        return table

    monkeypatch.setattr(shingle_join, "stage", counted)
    assert found(near_duplicates(docs(rows))) == brute_force(rows)
    assert "rarest" in written
    assert max(written.values()) < 60 * len(rows)


def test_memory_of_a_task_does_not_follow_its_batch(rng):
    words = [f"word{k}" for k in range(5000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    for step in (shingle_join._describe, shingle_join._sign(np.zeros(0, np.uint64))):
        tracemalloc.start()
        for _ in step(iter([batch])):
            pass
        _, most = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert most < 64 << 20


def test_odd_rows(docs, spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "a b c d e f g"),
            (8, "A b c d e f g"), (9, " "), (9, " "), (10, "x " * 50_000), (11, "y" * 200_000), (-3, "x " * 40_000)]
    want = brute_force(dict(rows).items())
    assert found(near_duplicates(docs(rows))) == want
    frame = docs(rows[:3] + [(None, "one two")]).selectExpr("doc_id", "text", "'x' AS id", "1 AS signature")
    assert {r.component_id for r in near_duplicates(frame).collect()} == {1, 2, 3, None}
    assert near_duplicates(docs([])).count() == 0


def test_sketches_never_claim_more_difference_than_there_is(rng):
    texts = [b""]
    for size in (3, 40, 140, 700):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [" ".join(edited(rng, base, edits)).encode() for edits in (0, 0, 1, size // 20, size)]
    sets = Sets(texts)
    parity, values = sets.parities(), [set(sets.values[i:j].tolist()) for i, j in zip(sets.first[:-1], sets.first[1:])]
    for a, one in zip(parity, values):
        for b, other in zip(parity, values):
            assert parity_distance(a, b) == parity_distance(b, a) <= len(one ^ other)
    assert parity_distance(parity[16], parity[20]) > 300  # unlike texts of 700 words
