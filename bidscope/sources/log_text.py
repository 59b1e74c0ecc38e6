"""Raw ad-log text: split lines into fields, quarantine short lines, type the fields.

A raw line holds the 85 log fields joined by commas, with no quoting. Lines
are split on every comma with empty pieces kept, so a line of 84 commas has 85
(empty) fields and is kept; a shorter line is rejected. Fields past the 85th
are carried by the scan and ignored when typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import is_blank, parse_double, parse_int, read_double, read_int, split_keep_empty
from bidscope.schema import LOG_FIELDS, LOG_WIDTH


def _with_fields(lines: DataFrame, value_col: str = "value", compat: bool = False) -> DataFrame:
    # ``compat``: the legacy split uses the line's length as its piece limit,
    # so a line of only 84 commas yields 84 pieces and is dropped.
    fields = F.split(F.col(value_col), ",", F.length(value_col)) if compat else split_keep_empty(value_col, ",")
    return lines.select(F.col(value_col).alias("value"), fields.alias("fields")) \
        .withColumn("n_fields", F.size("fields").cast("int"))


def log_scan(lines: DataFrame, value_col: str = "value", min_fields: int = LOG_WIDTH,
             compat: bool = False) -> DataFrame:
    """Lines with at least ``min_fields`` comma-separated fields: (fields, n_fields)."""
    return _with_fields(lines, value_col, compat).where(F.col("n_fields") >= min_fields).select("fields", "n_fields")


def log_rejects(lines: DataFrame, value_col: str = "value", min_fields: int = LOG_WIDTH,
                compat: bool = False) -> DataFrame:
    """Lines that ingest drops, verbatim, with their field count: (value, n_fields)."""
    return _with_fields(lines, value_col, compat).where(F.col("n_fields") < min_fields).select("value", "n_fields")


def log_typed(fields: DataFrame, fields_col: str = "fields") -> DataFrame:
    """Name and type the first 85 fields: text verbatim, bad or empty numbers become 0."""
    cols = []
    for pos, (name, kind) in enumerate(LOG_FIELDS):
        raw = F.col(fields_col).getItem(pos)
        if kind == "i":
            cols.append(parse_int(raw).alias(name))
        elif kind == "d":
            cols.append(parse_double(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return fields.select(*cols)


def lines_to_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Raw lines straight to the typed 85-column log."""
    return log_typed(log_scan(lines, value_col))


def ingest_audit(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """What typing the lines loses, per log column: (position, column_name, lines, blank, zeroed).

    ``blank`` counts values of white space only, ``zeroed`` the others that
    a number column cannot read and turns into 0. Lines with too few fields
    are left out. All columns are counted in one pass over the lines, and
    there is a row for each even if no line is left.
    """
    fields = log_scan(lines, value_col)
    reads = {"i": read_int, "d": read_double}
    counts = [F.count("*").alias("lines")]
    for pos, (_, kind) in enumerate(LOG_FIELDS):
        raw = F.col("fields").getItem(pos)
        counts.append(F.count_if(is_blank(raw)).alias(f"blank_{pos}"))
        if kind in reads:
            counts.append(F.count_if(~is_blank(raw) & reads[kind](raw).isNull()).alias(f"zeroed_{pos}"))
    rows = [F.struct(F.lit(pos + 1).alias("position"), F.lit(name).alias("column_name"), F.col("lines"),
                     F.col(f"blank_{pos}").alias("blank"), (F.col(f"zeroed_{pos}") if kind in reads else F.lit(0).cast("long")).alias("zeroed"))
            for pos, (name, kind) in enumerate(LOG_FIELDS)]
    return fields.agg(*counts).select(F.inline(F.array(*rows)))
