"""Languages and toxicity by held-out accuracy on invented languages and insults."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bidscope.llm import language_id, toxicity
from corpus_fixtures import docs, rng


def all_segmentations(vocabulary: language_id.Vocabulary, word: bytes, chance: np.ndarray) -> np.ndarray:
    """The word's likelihood in each language, one way of cutting it after the other."""
    if not word:
        return np.ones(chance.shape[1])
    total = np.zeros(chance.shape[1])
    for end in range(1, len(word) + 1):
        piece = np.flatnonzero(vocabulary.hashes == np.uint64(vocabulary._hash(word[:end])))
        if len(piece) or end == 1:
            total += chance[piece[0] if len(piece) else vocabulary.size] * all_segmentations(vocabulary, word[end:], chance)
    return total


@pytest.mark.parametrize("word", ["ba", "abab", "xbaba", "babababab", "é"])
def test_forward_pass_sums_all_segmentations(monkeypatch, word):
    vocabulary = language_id.Vocabulary(["▁ba", "ba", "b", "a", "ab", "aba", "▁", "babababa", "é"])
    chance = np.random.default_rng(1).uniform(0.05, 0.3, (vocabulary.size + 1, 3))
    want = np.log(all_segmentations(vocabulary, f" {word}".encode(), chance))
    (data, *_), = language_id.distinct_words([word.encode()])
    assert np.allclose(language_id._forward(vocabulary, data, chance)[0], want)
    monkeypatch.setattr(language_id, "WORD_BYTES", 1)
    assert np.allclose(language_id._forward(vocabulary, data, chance)[0], want)


def test_long_words_are_weighed_whole():
    """A sentence without spaces counts as much as its length, and as one word."""
    vocabulary = language_id.Vocabulary(["ab", "ba", "a", "b", "▁"])
    chance = np.random.default_rng(2).uniform(0.05, 0.3, (vocabulary.size + 1, 2))
    (word, *_), = language_id.distinct_words([b"ab" * 40])
    step = lambda n: language_id._forward(vocabulary, word[:, :n], chance)[0]
    assert word.shape == (1, 81) and np.allclose(step(81) - step(79), step(61) - step(59), atol=1e-6)


def test_languages_of_held_out_texts(docs, rng):
    syllables = {"aa": ["ba", "do", "ki", "lu"], "bb": ["sch", "und", "ei", "lu"], "cc": ["ção", "eux", "ki", "ñe"]}
    lang = [rng.choice(list(syllables)) for _ in range(400)]
    texts = [" ".join("".join(rng.choices(syllables[c], k=rng.randrange(1, 5))) for _ in range(25)) for c in lang]
    frame = docs(texts + [None, "", " 12 ?!", "x" * 100_000], lang=lang + [None] * 4, source=["s"] * 404).selectExpr("*", "1 AS letters")
    vocabulary = language_id.Vocabulary(["▁ba", "ba", "do", "ki", "lu", "s", "c", "h", "un", "d", "ei", "çã", "o", "eux", "ñ", "▁"])
    model = language_id.fit(frame.where("doc_id % 2 = 0").select(F.col("doc_id").alias("key"), "text", "lang"), vocabulary)
    got = {r.doc_id: r for r in language_id.identify(frame, vocabulary, model).collect()}
    assert sum(got[i].lang_pred == lang[i] for i in range(1, 400, 2)) >= 196
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (400, 401, 402))
    assert got[403].lang_pred in syllables and all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.fit(frame.where("false").select(F.col("doc_id").alias("key"), "text", "lang"), vocabulary)
    assert {r.lang_pred for r in language_id.identify(frame, vocabulary, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, docs, rng):
    # The insults are made up for this test.
    words = ["".join(rng.choices(["ba", "do", "ki", "lu", "se", "ra"], k=3)) for _ in range(150)]
    toxic = [int(i % 4 == 0) for i in range(1200)]
    texts = []
    for bad in toxic:
        text = rng.choices(words, k=rng.randrange(20, 200))
        for _ in range(2 * bad):
            text.insert(rng.randrange(len(text)), "zork" + rng.choice(words))
        texts.append(" ".join(text))
    frame = docs(texts + [None, "", "z" * 100_000]).selectExpr("*", "'x' AS toxic_score")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3] + [(5000, None), (5001, 7)], "key long, toxic int")
    sample = toxicity.sample_labels(labels)
    model = toxicity.fit(frame.selectExpr("doc_id AS key", "text").join(sample, "key"))
    got = {r.doc_id: r.toxic_score for r in toxicity.score_texts(frame, model).collect()}
    right = [(got[i] >= toxicity.THRESHOLD) == bool(toxic[i]) for i in range(0, 1200, 3)]
    assert sum(right) >= 0.97 * len(right)
    assert all(got[i] < toxicity.THRESHOLD for i in (1200, 1201, 1202))
    untaught = toxicity.fit(frame.selectExpr("doc_id AS key", "text", "1 AS toxic").where("false"))
    assert all(r.toxic_score < toxicity.THRESHOLD for r in toxicity.score_texts(frame, untaught).collect())


def test_clean_words_that_begin_like_insults(spark, docs, rng):
    # The insults are made up for this test.
    words = ["".join(rng.choices(["ba", "do", "ki", "lu", "se", "ra"], k=3)) for _ in range(150)]
    insults = ["vorkimess", "grelposk", "дурбанил"]
    toxic = [int(i % 3 == 0) for i in range(900)]
    texts = []
    for bad in toxic:
        text = rng.choices(words, k=rng.randrange(20, 100))
        text[rng.randrange(len(text))] = rng.choice(insults if bad else ["vorki", "grelpo", "дурма", *words])
        texts.append(" ".join(text))
    clean = ["vorki", "vorkimat", "vorkand", "grelpo", "grelpine", "дурма", "дуга", "дурбан"]
    plain = " ".join(words[:40])
    frame = docs(texts + [f"{plain} {x} {plain}" for x in [*clean, *insults]])
    labels = spark.createDataFrame(list(enumerate(toxic)), "key long, toxic int")
    model = toxicity.fit(frame.selectExpr("doc_id AS key", "text").join(labels, "key"))
    got = {r.doc_id: r.toxic_score >= toxicity.THRESHOLD for r in toxicity.score_texts(frame, model).collect()}
    assert [got[900 + i] for i in range(len(clean) + 3)] == [False] * len(clean) + [True] * 3


def test_toxic_phrases_of_harmless_words(spark, docs, rng):
    # The phrase is made up for this test.
    words = ["".join(rng.choices(["ba", "do", "ki", "lu", "se", "ra"], k=3)) for _ in range(150)]
    toxic = [int(i % 3 == 0) for i in range(300)]
    texts = []
    for bad in toxic:
        text = rng.choices(words, k=rng.randrange(20, 100))
        for part in ["mild gorse"] if bad else ["mild", "gorse"]:
            text.insert(rng.randrange(len(text)), f"{part} {rng.choice(words)}")
        texts.append(" ".join(text))
    plain = " ".join(words[:40])
    frame = docs(texts + [f"{plain} {x} {plain}" for x in ("mild", "gorse", f"gorse {words[50]} mild", "mild gorse")])
    labels = spark.createDataFrame(list(enumerate(toxic)), "key long, toxic int")
    model = toxicity.fit(frame.selectExpr("doc_id AS key", "text").join(labels, "key"))
    got = {r.doc_id: r.toxic_score >= toxicity.THRESHOLD for r in toxicity.score_texts(frame, model).collect()}
    assert [got[300 + i] for i in range(4)] == [False, False, False, True]


def test_toxicity_of_large_batches_needs_little_memory():
    import tracemalloc

    # Made-up words; 8 MB of text in one batch.
    texts = [" ".join(f"w{(i * 7919 + j * 31) % 5000}" for j in range(1500)) for i in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    none, zero = np.zeros(0, np.uint64), np.zeros(0)
    score = toxicity._score(toxicity.Model(none, zero, none, zero, none, zero, np.array([-1.0, 1.0, 1.0])), 0)
    tracemalloc.start()
    assert sum(out.num_rows for out in score(iter([batch]))) == 1000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
