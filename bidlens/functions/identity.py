"""Device identity expressions: the prioritized identity list and the user key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.text import not_blank, optional_item
from bidlens.layout import IDENTITY_PRIORITY, IDENTITY_PRIORITY_NORMALIZED

ANONYMOUS_PREFIX = "ANON:"


def identity_list(normalize: bool = False) -> Column:
    """Every non-blank identity of the row, upper-cased and prefixed, in priority order.

    By default the sha1 digest of androidid shares the prefix of imeisha1, so
    the two can name one user; ``normalize`` gives it a prefix of its own.
    """
    order = IDENTITY_PRIORITY_NORMALIZED if normalize else IDENTITY_PRIORITY
    items = [
        optional_item(not_blank(c), F.concat(F.lit(prefix), F.upper(F.col(c))))
        for c, prefix in order
    ]
    return F.concat(*items)


def has_identity() -> Column:
    """True when any identity column is non-blank.

    Written on the source columns, so the filter reaches the Parquet scan.
    """
    cond = None
    for c, _ in IDENTITY_PRIORITY:
        cond = not_blank(c) if cond is None else (cond | not_blank(c))
    return cond


def winning_identity_column() -> Column:
    """Name of the first non-blank identity column, or 'none'."""
    expr = F.lit("none")
    for c, _ in reversed(IDENTITY_PRIORITY):
        expr = F.when(not_blank(c), F.lit(c)).otherwise(expr)
    return expr


def anonymous_key(key: Column) -> Column:
    """Deterministic key for an event without identity: prefix plus MD5 of the key column."""
    return F.concat(F.lit(ANONYMOUS_PREFIX), F.md5(key.cast("binary")))


def user_key(ids: Column, session: Column) -> Column:
    """The first identity, or the anonymous key of the session when there is none.

    Never NULL (a row with neither gets the bare prefix), so joins on the key
    need no inferred not-NULL filter, which would be pushed down and rebuild
    the identity list a second time per row.
    """
    return F.coalesce(F.get(ids, 0), anonymous_key(session), F.lit(ANONYMOUS_PREFIX))
