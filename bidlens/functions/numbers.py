"""Number parsing rules for raw log fields.

Two grammars are in use:

* ``jvm_int`` / ``jvm_double`` reproduce the text ingest: a field that the JVM
  number parser would reject becomes 0. Spark's own cast is more lenient (it
  trims and accepts ``inf``), so each cast is guarded by a regular expression.
* ``is_valid_int_field`` / ``is_valid_double_field`` are the validation rules
  used to quarantine raw lines before typing them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.text import col_of

# Optional sign and ASCII digits, nothing else (the JVM integer parser's grammar).
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# The JVM double parser's grammar: surrounding control/space characters, a sign,
# NaN, Infinity, or a decimal with optional exponent and optional type suffix.
# Group 1 is the number without the surrounding characters and the suffix.
# The suffix may only follow a digit or a point, never NaN or Infinity.
_JVM_DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*([+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"
    r"(?:(?<=[0-9.])[fFdD])?[\x00-\x20]*\z"
)

# Validation grammar for double fields: a decimal with optional exponent, or
# NaN / Infinity, with optional sign and surrounding spaces.
DOUBLE_PATTERN = (
    r"\A *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z"
)


def jvm_int(c: Column | str) -> Column:
    """Integer value of a text field, 0 when the JVM parser would reject it."""
    c = col_of(c)
    parsed = F.when(c.rlike(INT_PATTERN), c.try_cast("int"))
    return F.coalesce(parsed, F.lit(0))


def jvm_double(c: Column | str) -> Column:
    """Double value of a text field, 0.0 when the JVM parser would reject it."""
    number = F.regexp_extract(col_of(c), _JVM_DOUBLE_PATTERN, 1)
    return F.coalesce(F.when(number != "", number.try_cast("double")), F.lit(0.0))


def is_valid_int_field(c: Column | str) -> Column:
    """An empty field, or a signed ASCII integer within 32-bit range."""
    c = col_of(c)
    return (c == "") | (c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull())


def is_valid_double_field(c: Column | str) -> Column:
    """An empty field, or a decimal / NaN / Infinity with optional surrounding spaces."""
    c = col_of(c)
    return (c == "") | c.rlike(DOUBLE_PATTERN)
