"""Toxicity from two language models, one of toxic and one of ordinary texts.

A word's own weight is, as in Kneser-Ney models, the number of
different words it follows, so a phrase copied a thousand times counts once,
and whatever is rare in a class falls back to counts shared by both, where it
speaks for neither. Words too rare to speak for themselves fall back to a stem,
their first letters, whose weight is the number of different words it begins:
an insult does not make its first letters suspicious, only many inflected or
compounded forms of one do, and they must part right after the stem. A pair of
words, however rare the first is, confirms or overrules its second word if the
classes use the pair unequally beyond the sampling error. A text is
scored by the difference of its log-likelihoods per word, over the whole text
and over its most suspicious ``PASSAGE`` words, so that one insult in a long
text is not averaged away. A logistic curve, fitted on texts the models have not seen, turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import Words, mix, slices, stems_of, texts_in, words_of

SAMPLE_TEXTS = 4000
SLICE_BYTES = 1 << 19  # working out a slice takes some hundred times its size
DISCOUNT = 1.0
DEVIATIONS = 2.0
LEAST = 4
PASSAGE = 1
STEMS = (4, 5, 6, 7)
THRESHOLD = 0.7


@dataclass
class Model:
    """Log-likelihood differences (toxic - ordinary): of words, of stems, and of pairs."""

    words: np.ndarray
    word_value: np.ndarray
    stems: np.ndarray
    stem_value: np.ndarray
    pairs: np.ndarray
    pair_value: np.ndarray
    curve: np.ndarray  # weights of (1, whole text, best passage)


def _words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Words without punctuation at their ends, and the hash of the word before each."""
    words = words_of([t.translate(_BARE) for t in texts])
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]]) if len(words.hashes) else words.hashes
    starts = words.first[:-1]
    before[starts[starts < len(before)]] = np.uint64(0)
    return words, before


#: Punctuation separates words here.
_BARE = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + word)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(first, before, word, toxic) for each distinct run of three words in a slice."""
    for batch in batches:
        toxic = np.array(batch.column(0).to_pylist())
        for at, part in slices(texts_in(batch.column(1)), SLICE_BYTES):
            words, before = _words(part)
            word = words.hashes
            label = np.repeat(toxic[at:at + len(part)], np.diff(words.first)).astype(np.uint64)
            third = np.concatenate([np.zeros(1, np.uint64), before[:-1]])
            _, one = np.unique(_pair(third, _pair(before, word)) + label, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[one].view(np.int64)) for x in (third, before, word)), pa.array(label[one].astype(np.int32))],
                ["first", "before", "word", "toxic"])


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, word, its stems) for each distinct word in a slice; stem 0 if the word is not longer."""
    for batch in batches:
        toxic = np.array(batch.column(0).to_pylist())
        for at, part in slices(texts_in(batch.column(1)), SLICE_BYTES):
            words, _ = _words(part)
            label = np.repeat(toxic[at:at + len(part)], np.diff(words.first)).astype(np.uint64)
            _, one = np.unique(_pair(words.hashes, label), return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(label[one].astype(np.int32)), *(pa.array(x.view(np.int64)) for x in (words.hashes[one], *stems_of(words, one, STEMS)))],
                ["toxic", "word", *(f"stem{n}" for n in STEMS)])


def sample_labels(labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``sample_texts`` rows of each label in ``labels`` (key, toxic), by the smallest hashes of their keys.

    Rows with another label than 0 or 1 are left out. What is fitted on the
    sample does not grow with the table.
    """
    labels = labels.where("toxic IN (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    share = [sample_texts / max(counts.get(k, 1), 1) for k in (0, 1)]
    return labels.where(drawn < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))


def _kept(count: np.ndarray | float) -> np.ndarray:
    """What a count stands for beyond its sampling error; the rest goes to the shared counts."""
    return np.maximum(count - DISCOUNT - DEVIATIONS * np.sqrt(count), 0)


def _stem_values(forms: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Stems that begin enough words to speak for a class, in rising order, and their log-likelihood differences beyond the sampling error."""
    longer = [*(f"if(stem{n} = 0, word, stem{n})" for n in STEMS[1:]), "word"]
    each = ", ".join(f"struct(stem{n} AS stem, {x} AS longer)" for n, x in zip(STEMS, longer))
    forms = forms.distinct().persist()
    total = forms.agg(*[F.count_if(F.col("toxic") == k).alias(f"n{k}") for k in (1, 0)]).first()
    stems = forms.selectExpr("toxic", f"inline(array({each}))").where("stem != 0").groupBy("stem").agg(
        *[F.count_if(F.col("toxic") == k).alias(f"n{k}") for k in (1, 0)],
        F.expr("bit_count(bit_or(if(toxic = 1, shiftleft(1L, int(pmod(longer, 64))), 0L)))").alias("branches"))
    speaking = _speaking(stems, total["n1"], total["n0"]).where(
        (F.col("value") < 0) | (F.col("branches") >= LEAST)).toPandas()
    forms.unpersist()
    return _sorted(speaking["stem"].to_numpy(np.int64).view(np.uint64), speaking["value"].to_numpy(float))


def _speaking(counts: DataFrame, total1: int, total0: int) -> DataFrame:
    """Rows whose counts n1 and n0 differ between the classes beyond the sampling error, with that excess as ``value``."""
    n1, n0 = F.col("n1") + 0.5, F.col("n0") + 0.5
    ratio = F.log(n1 / (total1 + 1)) - F.log(n0 / (total0 + 1))
    excess = F.abs(ratio) - DEVIATIONS * F.sqrt(1 / n1 + 1 / n0)
    return counts.withColumn("value", F.signum(ratio) * excess).where(excess > 0)


def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order]


def _model(runs: DataFrame, forms: DataFrame) -> Model:
    """The tables for scoring, from distinct runs of three words, so that copied text counts once; only words and pairs that can speak for a class are kept."""
    pairs = runs.distinct().groupBy("before", "word").agg(
        *[F.count_if(F.col("toxic") == k).alias(f"n{k}") for k in (1, 0)]).persist()
    kinds = [F.count_if(F.col(f"n{k}") > 0).alias(f"kinds{k}") for k in (1, 0)]
    words = pairs.groupBy("word").agg(*kinds, F.count("*").alias("kinds")).where(
        F.col("kinds") >= LEAST).toPandas().sort_values("word")
    total = pairs.agg(*kinds, F.count("*").alias("kinds")).first()
    runs_of = pairs.agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in (1, 0)]).first()
    unequal = _speaking(pairs.where("before != 0"), runs_of["n1"] or 0, runs_of["n0"] or 0).toPandas()
    pairs.unpersist()
    shared = words["kinds"].to_numpy() / max(total["kinds"], 1)
    chance = {}
    for k in (1, 0):
        own, all_ = words[f"kinds{k}"].to_numpy(), max(total[f"kinds{k}"], 1)
        kept = _kept(own) / all_
        chance[k] = kept + (1 - kept.sum()) * shared
    of_word = np.log(chance[1] / chance[0])
    hashed = _pair(*(unequal[x].to_numpy(np.int64).view(np.uint64) for x in ("before", "word")))
    own_words = words["word"].to_numpy(np.int64).view(np.uint64)
    speaks = np.maximum(*(_kept(words[f"kinds{k}"].to_numpy()) for k in (1, 0))) > 0
    return Model(*_sorted(own_words[speaks], of_word[speaks]), *_stem_values(forms),
                 *_sorted(hashed, unequal["value"].to_numpy(float)), np.array([-1.0, 0.0, 0.0]))


def _look_up(table: np.ndarray, values: np.ndarray, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
    if not len(table):
        return np.broadcast_to(default, len(keys)).astype(float)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], default)


def _refine(value: np.ndarray, general: np.ndarray) -> np.ndarray:
    """The value of something more specific, unless it says nothing or only less of the same."""
    return np.where((value == 0) | (value * general > 0) & (abs(value) < abs(general)), general, value)


def evidence(texts: list[bytes], model: Model) -> np.ndarray:
    """For each text: mean log-likelihood difference per word of the whole text, and of its best passage."""
    words, before = _words(texts)
    word, first = words.hashes, words.first
    own = _look_up(model.words, model.word_value, word, np.nan)
    rare = np.flatnonzero(np.isnan(own))
    own[rare] = 0.0
    for stem in stems_of(words, rare, STEMS):
        own[rare] = _refine(_look_up(model.stems, model.stem_value, stem, 0.0), own[rare])
    total = np.concatenate([[0.0], np.cumsum(_refine(_look_up(model.pairs, model.pair_value, _pair(before, word), 0.0), own))])
    out = np.zeros((len(texts), 2))
    some = np.flatnonzero(np.diff(first) > 0)
    if len(some):
        start, stop = first[some], first[some + 1]
        out[some, 0] = (total[stop] - total[start]) / (stop - start)
        end = np.arange(1, len(total))
        begin = np.maximum(end - PASSAGE, np.repeat(start, stop - start))
        out[some, 1] = np.maximum.reduceat((total[end] - total[begin]) / PASSAGE, start)
    return out


def _fit_curve(features: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton steps, both labels weighing the same."""
    scale = np.maximum(features.std(0), 1e-9)
    x = np.column_stack([np.ones(len(features)), features / scale])
    weight = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (label - p)) - 0.01 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return w / np.concatenate([[1.0], scale])


def fit(labelled: DataFrame) -> Model:
    """A model from a bounded sample (key, text, toxic) of labelled texts.

    Two thirds of the texts are for the language models and the rest for the
    curve. Without texts of both labels nothing is toxic.
    """
    sample = labelled.select("toxic", "text", (F.pmod(F.xxhash64("key", F.lit(1)), F.lit(3)) == 0).alias("held")).persist()
    taught = sample.where("NOT held").select("toxic", "text")
    model = _model(taught.mapInArrow(_count, "first long, before long, word long, toxic int"),
                   taught.mapInArrow(_forms, f"toxic int, word long, {', '.join(f'stem{n} long' for n in STEMS)}"))
    rows = sample.where("held").select("toxic", "text").mapInArrow(
        _with_evidence(model), "toxic int, whole double, passage double").toPandas()
    sample.unpersist()
    if rows["toxic"].nunique() == 2:
        model.curve = _fit_curve(rows[["whole", "passage"]].to_numpy(), rows["toxic"].to_numpy())
    return model


def _with_evidence(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(texts_in(batch.column(1)), SLICE_BYTES):
                found = evidence(part, model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)).cast(pa.int32()), *map(pa.array, found.T)], ["toxic", "whole", "passage"])
    return run


def _score(model: Model, text_at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(texts_in(batch.column(text_at)), SLICE_BYTES):
                log_odds = model.curve[0] + evidence(part, model) @ model.curve[1:]
                score = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
                own = batch.slice(at, len(part))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(score)], [*own.schema.names, "toxic_score"])
    return run


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxic_score`` (0 to 1) from each whole text; a column of that name is replaced.

    Texts that are null, empty or without a known word get the score of a
    text that speaks for neither side.
    """
    rows = docs.drop("toxic_score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(_score(model, rows.columns.index(text_col)), f"{schema}, toxic_score double")
