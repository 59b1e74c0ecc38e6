"""A corpus mixed to target weights: token totals raked to several margins, then documents sampled.

Documents fall into cells by source, language and topic. Iterative proportional
fitting scales the cells' token totals to the target share of every source,
then of every language, then of every topic, and again until all margins
agree; a cell never gets more tokens than it has. A document is kept with the
probability (fitted tokens) / (tokens) of its cell, drawn from a hash of the
row, so that a rerun keeps the same documents. Only the table of cells takes
part in the fitting, and a source with a third of all rows is one row per
language and topic there.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.staging import stage

MARGINS = ("source", "lang", "topic")
#: Texts that contain one of the marks belong to the topic; the first that fits counts.
TOPIC_MARKS = {
    "legal": ["License", "Copyright", "copyright"],
    "tabular": [" | "],
    "contact": ["@"],
}
OTHER_TOPIC = "prose"
KEEP = 0.7
EVENNESS = 0.7
TOLERANCE = 0.01
ROUNDS = 50


def topic(text: Column | str, marks: Mapping[str, list[str]] = TOPIC_MARKS) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    named = [F.when(F.greatest(*[F.contains(text, F.lit(m)) for m in [*words, words[0]]]), name) for name, words in marks.items()]
    return F.coalesce(*named, F.lit(OTHER_TOPIC))


def token_count(text: Column | str) -> Column:
    """Pieces between spaces and line feeds; 1 at least, also for a null text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    bare = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    return F.length(text) - F.length(bare) + 1


def even_targets(cells: DataFrame, margin: str, evenness: float = EVENNESS) -> DataFrame:
    """(margin, share): shares of tokens raised to the power ``evenness``, which lifts small sources."""
    totals = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(evenness)).alias("weight"))
    return totals.join(totals.agg(F.sum("weight").alias("all")), F.lit(True)).select(
        margin, (F.col("weight") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float = KEEP, tolerance: float = TOLERANCE,
         rounds: int = ROUNDS) -> DataFrame:
    """``cells`` with ``fitted`` tokens whose margins have the target shares of ``keep`` of all tokens.

    Where a margin asks for more tokens than its cells have, it gets all of
    them. Fitting ends when no margin moves by more than ``tolerance`` of the
    goal; if ``rounds`` rounds are not enough for that, a warning tells what still moves.
    """
    goal = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    fitted = cells.withColumn("fitted", F.col("tokens") * keep)
    for _ in range(rounds):
        moved = 0.0
        for margin, target in targets.items():
            sums = fitted.groupBy(F.col(margin).alias("value")).agg(F.sum("fitted").alias("now"))
            wanted = target.select(F.col(margin).alias("named"), "share")
            factors = sums.join(wanted, F.col("value").eqNullSafe(F.col("named")), "left").select(
                "value", (F.coalesce("share", F.lit(0.0)) * goal / F.greatest("now", F.lit(1e-9))).alias("factor"))
            fitted = stage(fitted.join(factors, fitted[margin].eqNullSafe(factors["value"])).withColumn(
                "before", F.col("fitted")).withColumn("fitted", F.least("tokens", F.col("fitted") * F.col("factor"))).drop(
                "value", "factor"), "fitted")
            change = fitted.agg(F.sum(F.abs(F.col("fitted") - F.col("before")))).first()[0] or 0.0
            moved = max(moved, change / goal if goal else 0.0)
            fitted = fitted.drop("before")
        if moved <= tolerance:
            break
    else:
        warnings.warn(f"margins still move by {moved:.1%} of the tokens after {rounds} rounds", stacklevel=2)
    return fitted


def mix_sources(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, keep: float = KEEP,
                text_col: str = "text", seed: int = 0) -> DataFrame:
    """The sampled rows of ``docs`` with ``topic``, ``tokens`` and ``probability`` after their own columns.

    ``targets`` gives a table (margin, share) per margin; without one, shares
    are evened out (``even_targets``). Rows without a source or language form
    a group of their own. Columns of ``docs`` named like the added ones are
    replaced. Repeated rows are kept or dropped together.
    """
    added = ["topic", "tokens", "probability"]
    own = [c for c in docs.columns if c not in added]
    rows = docs.select(*own, topic(text_col).alias("topic"), token_count(text_col).alias("tokens"))
    cells = stage(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    fitted = rake(cells, targets or {m: stage(even_targets(cells, m), "targets") for m in MARGINS}, keep)
    chance = fitted.select(*[F.col(m).alias(f"__{m}") for m in MARGINS], (F.col("fitted") / F.col("tokens")).alias("probability"))
    same = [F.col(m).eqNullSafe(F.col(f"__{m}")) for m in MARGINS]
    drawn = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in own if c != text_col], "tokens"), F.lit(1 << 52)) / float(1 << 52)
    return rows.join(chance, same[0] & same[1] & same[2]).where(drawn < F.col("probability")).select(*own, *added)
