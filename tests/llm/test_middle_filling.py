"""Fill-in-the-middle texts against a plain listing of the units, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from bidscope.llm.middle_filling import Forms, Units, WaveletMatrix, fill_in_middle, original_text

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)
ODD_TEXTS = [None, "", "a", "  ", "One two, three.", "holds a <S> mark", "Ünder stand\n\n你好 🙂🙃 x", "ab" * 3000, "z" * 50, "a b " * 60_000]


def plainly(key: int | None, text: str, forms: Forms) -> tuple:
    """The expected row, from a list of all units."""
    digest = hashlib.sha256(f"{forms.seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    start, end = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, start), (start, end), (end, len(units))))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= forms.cut_percent:
        return text, "plain", len(units), None, None
    if h[3] % 100 < forms.suffix_first_percent:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_forms_and_originals(spark):
    pick = random.Random(5)
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id at all"), (4, ODD_TEXTS[4])]
    rows += [(100 + i, "".join(pick.choices("ab Zé1\n<PS>M.", k=pick.randrange(60)))) for i in range(400)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, output string")
    for forms in (Forms(), Forms(cut_percent=100, suffix_first_percent=50, seed=7)):
        got = fill_in_middle(docs, forms=forms).withColumn("back", original_text(forms=forms)).collect()
        found = sorted(((r.doc_id or -1, r.output, r.form, r.units, r.prefix_chars, r.middle_chars) for r in got), key=str)
        assert found == sorted(((k or -1, *plainly(k, t or "", forms)) for k, t in rows), key=str)
        assert sorted((r.doc_id or -1, r.back) for r in got) == sorted((k or -1, t or "") for k, t in rows)
        assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_an_empty_table_has_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(empty).select("doc_id", F.length("output")).collect() == []


def test_ranks_count_every_class():
    classes = np.random.default_rng(3).integers(0, 4, 500).astype(np.uint8)
    matrix, places = WaveletMatrix(classes), np.arange(501)
    for which in range(4):
        assert matrix.rank(which, places).tolist() == [int((classes[:i] == which).sum()) for i in places]


def test_every_boundary_is_found():
    texts = ["ab, cd", "", "x", "12 ab\n"]
    units = Units(texts)
    assert units.count.tolist() == [len(UNIT.findall(t)) for t in texts]
    for i, text in enumerate(texts):
        for k in range(len(UNIT.findall(text)) + 1):
            asked = np.minimum(k, units.count)
            assert units.place(asked)[i] == len("".join(UNIT.findall(text)[:k]))
