"""String column helpers shared by parsers, taggers and reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or ''. A space is not blank."""
    c = col_of(c)
    return c.isNull() | (c == "")


def not_blank(c: Column | str) -> Column:
    """True when the value is neither NULL nor ''; never NULL itself."""
    c = col_of(c)
    return c.isNotNull() & (c != "")


def strip_one_cr(c: Column | str) -> Column:
    """Removes one trailing carriage return, as a line reader does for CRLF files."""
    return F.regexp_replace(col_of(c), r"\r\z", "")


def jvm_trim(c: Column | str) -> Column:
    """Strips every character from U+0000 to U+0020 at both ends.

    Spark's trim only removes spaces; log fields are compared after the wider
    strip that JVM string trimming performs.
    """
    return F.regexp_replace(col_of(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    c = col_of(c)
    return F.length(c) + F.length(F.regexp_replace(c, r"[^\x{10000}-\x{10FFFF}]", ""))


def split_keep_empty(c: Column | str, sep_regex: str) -> Column:
    """Splits on every match of the separator, keeping empty and trailing pieces."""
    return F.split(col_of(c), sep_regex, -1)


def optional_item(condition: Column, value: Column) -> Column:
    """A one-element array holding ``value`` when ``condition`` is true, else an empty array.

    Concatenating such arrays builds a list without NULLs and without a
    higher-order function, so the expression stays in generated code.
    """
    return F.when(condition, F.array(value)).otherwise(F.array().cast("array<string>"))


def explode_values(c: Column | str) -> Column:
    """One row per element of the array; callers drop NULL elements with a filter after it.

    A plain ``explode`` makes the optimizer add a non-empty-array filter and
    push it below the projection that computes the array, evaluating that
    expression twice per row. The outer form adds no such filter; an empty or
    NULL array comes out as a single NULL element, which the caller's
    not-NULL filter removes.
    """
    return F.explode_outer(col_of(c))


def field_count(c: Column | str, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields (separators + 1), without splitting.

    Cheap enough to evaluate in a filter that the optimizer pushes below the
    projection that does the real split.
    """
    c = col_of(c)
    return F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit(""))) + 1
