"""Device-id expressions: which rows carry an id, the row's ids, and its primary id.

An id is written as its kind's prefix, ": " and the stored value verbatim
(untrimmed, case kept). Ids are taken in the priority order of
``schema.ID_COLUMNS``; the same value in two columns gives two ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.functions.text import not_blank
from bidscope.schema import ID_COLUMNS


def _prefixed(name: str, prefix: str) -> Column:
    return F.when(not_blank(name), F.concat(F.lit(prefix + ": "), F.col(name)))


def has_device_id(compat: bool = False) -> Column:
    """True when at least one of the 15 id columns is not blank.

    ``compat`` keeps the legacy test, where any non-empty value (white
    space included) counts.
    """
    # The plain "!= ''" tests are pushed to the Parquet scan; the regex test
    # then rejects values made only of white space.
    cheap = reduce(lambda a, b: a | b, [F.col(c) != F.lit("") for c, _ in ID_COLUMNS])
    if compat:
        return cheap
    exact = reduce(lambda a, b: a | b, [not_blank(c) for c, _ in ID_COLUMNS])
    return cheap & exact


def all_user_ids() -> Column:
    """Every present id of the row, prefixed, in priority order (an empty list if none)."""
    return F.filter(F.array(*[_prefixed(c, p) for c, p in ID_COLUMNS]), lambda x: x.isNotNull())


def primary_user_id(compat: bool = False) -> Column:
    """The first present id in priority order, or NULL.

    ``compat`` gives the legacy single-id values: every kind is
    written ``"IM:"`` + value with no space, and a row whose first present id
    is its mac gets the (blank) imei instead.
    """
    if not compat:
        return F.coalesce(*[_prefixed(c, p) for c, p in ID_COLUMNS])
    picks = [F.when(not_blank(c), F.concat(F.lit("IM:"), F.col("imei" if c == "mac" else c))) for c, _ in ID_COLUMNS]
    return F.coalesce(*picks)


def id_columns() -> list[str]:
    return [c for c, _ in ID_COLUMNS]
