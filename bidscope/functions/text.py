"""Column expressions for text: blank tests, splitting and lenient number parsing.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space. White space here is the JVM's notion
# (tab, line breaks, file/group/record/unit separators) plus every Unicode
# space separator (U+3000, no-break spaces, ...) and NEL.
_NOT_SPACE = r"[^\t\n\x0B\f\r\x1C-\x1F\p{Z}\x{85}]"

# Grammar of a decimal floating-point literal as the JVM parses it after
# trimming control characters and spaces: optional sign, then NaN, Infinity or
# digits with an optional fraction, exponent and type suffix.
# Anchored with \A and \z: "$" would also match before a final line break,
# and "1\r" is not a number to the JVM.
_JVM_DOUBLE = (
    r"\A[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)
_JVM_INT = r"\A[+-]?[0-9]+\z"
# Characters the JVM trims around a number: controls and the space.
_CONTROL_AND_SPACE = "".join(chr(i) for i in range(33))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(c: Column | str) -> Column:
    """True when the text has a character other than white space; NULL counts as blank."""
    c = col_of(c)
    return F.coalesce((c != F.lit("")) & c.rlike(_NOT_SPACE), F.lit(False))


def is_blank(c: Column | str) -> Column:
    return ~not_blank(c)


def split_keep_empty(c: Column | str, sep_regex: str) -> Column:
    """Split on every separator, keeping empty pieces, trailing ones included."""
    return F.split(col_of(c), sep_regex, -1)


def split_drop_trailing(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator and drop trailing empty pieces.

    A value made only of separators, or the empty string, gives an empty list.
    """
    c = col_of(c)
    quoted = "\\" + sep if sep in "|.;^$*+?()[]{}\\" else sep
    stripped = F.regexp_replace(c, quoted + r"+\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(stripped, quoted, -1))


def read_int(c: Column | str) -> Column:
    """Text to a 32-bit int the way the JVM's integer parser reads it, or NULL.

    No trimming: " 1" is not a number. Values out of the int range give NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(_JVM_INT), c.try_cast("int"))


def read_double(c: Column | str) -> Column:
    """Text to a double the way the JVM's double parser reads it, or NULL.

    Leading and trailing spaces and control characters are ignored. The text
    must match the JVM's literal grammar (so "inf" or "nan" are not numbers,
    while NaN, Infinity and a trailing type suffix are); Spark's cast then
    reads every form that grammar allows.
    """
    trimmed = F.btrim(col_of(c), F.lit(_CONTROL_AND_SPACE))
    return F.when(trimmed.rlike(_JVM_DOUBLE), trimmed.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """``read_int``, with 0 for anything that is no number."""
    return F.coalesce(read_int(c), F.lit(0))


def parse_double(c: Column | str) -> Column:
    """``read_double``, with 0.0 for anything that is no number."""
    return F.coalesce(read_double(c), F.lit(0.0))
