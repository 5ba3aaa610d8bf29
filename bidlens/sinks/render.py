"""Tuple-style text lines for counts, funnels and profiles.

The lines follow the text form of the original reports:
``((P1,C1),5)``, ``((P1,C1),List(3.0, 0.0, ...))``, ``(News,List(...))`` and
``(U1,List((Kcars,1), (ZPP1,2)))``. Numbers are rendered like JVM doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.layout import FUNNEL_METRICS


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def jvm_double_text(c: Column) -> Column:
    """A double as the JVM prints it: 3.0, 0.25, 1.0E7, NaN, Infinity."""
    d = c.cast("double")
    plain = d.cast("string")
    whole = F.when(plain.rlike(r"\A-?[0-9]+\z"), F.concat(plain, F.lit(".0"))).otherwise(plain)
    return F.coalesce(whole, F.lit("null"))


def key_count_lines(df: DataFrame, keys: Sequence[str], count: str = "event_count",
                    keep: Sequence[str] = ()) -> DataFrame:
    """``((k1,k2),n)`` lines, plus any ``keep`` columns (for ordering or partitioning)."""
    key = F.concat(F.lit("("), F.concat_ws(",", *[_text(k) for k in keys]), F.lit(")"))
    line = F.concat(F.lit("("), key, F.lit(","), _text(count), F.lit(")")).alias("value")
    return df.select(*keep, line)


def metrics_list(metrics: Sequence[str] = FUNNEL_METRICS) -> Column:
    return F.concat(F.lit("List("), F.concat_ws(", ", *[jvm_double_text(F.col(m)) for m in metrics]), F.lit(")"))


def funnel_lines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``((k1,k2),List(...))`` for several keys, ``(k,List(...))`` for one."""
    if len(keys) == 1:
        key = _text(keys[0])
    else:
        key = F.concat(F.lit("("), F.concat_ws(",", *[_text(k) for k in keys]), F.lit(")"))
    return df.select(F.concat(F.lit("("), key, F.lit(","), metrics_list(), F.lit(")")).alias("value"))


def profile_lines(profiles: DataFrame) -> DataFrame:
    """One ``(user,List((tag,weight), ...))`` line per user, tags sorted."""
    pairs = F.array_sort(F.collect_list(F.struct("tag", "weight")))
    rendered = F.transform(pairs, lambda p: F.concat(F.lit("("), p["tag"], F.lit(","), p["weight"].cast("string"), F.lit(")")))
    return profiles.groupBy("user_id").agg(rendered.alias("_items")).select(
        F.concat(F.lit("("), _text("user_id"), F.lit(",List("), F.concat_ws(", ", "_items"), F.lit("))")).alias("value")
    )
