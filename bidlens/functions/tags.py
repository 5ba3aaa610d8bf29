"""Event taggers as column expressions.

Each tagger returns an ``array<string>`` column, so any list of taggers (built-in
or user-written) can be merged per event with :func:`merge_tags`. A tag counts
at most once per event. The codes and the default texts are the product's tag
vocabulary and are matched byte for byte, trailing spaces included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.text import is_blank, jvm_trim, not_blank, optional_item, split_keep_empty, utf16_length

# Default names used when no name is known.
UNKNOWN_SLOT_TYPE = "未知类型"
UNKNOWN_KEYWORDS_TAG = "K未知"

# Operating system codes: client 1, 2, 3, anything else.
OS_CODES = ["D00010001", "D00010002", "D00010003"]
OS_OTHER = "D00010004"

# Network names exactly as the SDK writes them, and their codes (trailing space included).
NETWORK_CODES = [("WIFI ", "D00020001 "), ("4G  ", "D00020002 "), ("3G  ", "D00020003 "), ("2G  ", "D00020004 ")]
NETWORK_OTHER = "D00020005 "

# Carriers (mobile, unicom, telecom) and their codes (trailing space included).
CARRIER_CODES = [("移动", "D00030001 "), ("联通", "D00030002 "), ("电信", "D00030003 ")]
CARRIER_OTHER = "D00030004 "

# Keyword length bounds in UTF-16 code units.
KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8


def _one(tag: Column) -> Column:
    return F.array(tag)


def ad_slot_type_tags(c: Column | str = "adspacetype") -> Column:
    """'LC' + n when n > 9, else 'LC0' + n; NULL counts as 0 (no truncation as lpad would do)."""
    n = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))
    return _one(F.when(n > 9, F.concat(F.lit("LC"), n.cast("string"))).otherwise(
        F.concat(F.lit("LC0"), n.cast("string"))))


def ad_slot_name_tags(c: Column | str = "adspacetypename") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return _one(F.concat(F.lit("LN"), F.when(is_blank(col), F.lit(UNKNOWN_SLOT_TYPE)).otherwise(col)))


def app_tags(resolved_name: Column) -> Column:
    """'APP ' + the resolved app name (see operators.apps.filled_name)."""
    return _one(F.concat(F.lit("APP "), resolved_name))


def channel_tags(c: Column | str = "adplatformproviderid") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return _one(F.concat(F.lit("CN "), F.coalesce(col, F.lit(0)).cast("string")))


def os_tags(c: Column | str = "client") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(OS_OTHER)
    for code_value, code in reversed(list(enumerate(OS_CODES, start=1))):
        expr = F.when(col == code_value, F.lit(code)).otherwise(expr)
    return _one(expr)


def network_tags(c: Column | str = "networkmannername", normalize: bool = False) -> Column:
    """Exact match on the SDK's space-padded names; ``normalize`` trims both sides."""
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(NETWORK_OTHER.strip() if normalize else NETWORK_OTHER)
    for name, code in reversed(NETWORK_CODES):
        if normalize:
            expr = F.when(jvm_trim(col) == name.strip(), F.lit(code.strip())).otherwise(expr)
        else:
            expr = F.when(col == name, F.lit(code)).otherwise(expr)
    return _one(expr)


def carrier_name(c: Column | str = "ispname") -> Column:
    """The carrier after stripping control and space characters; NULL when not one of the three."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = jvm_trim(col)
    return F.when(trimmed.isin([name for name, _ in CARRIER_CODES]), trimmed)


def carrier_tags(c: Column | str = "ispname", normalize: bool = False) -> Column:
    """Carrier code after stripping control and space characters; ``normalize`` drops the codes' trailing space."""
    trimmed = jvm_trim(F.col(c) if isinstance(c, str) else c)
    fix = (lambda code: code.strip()) if normalize else (lambda code: code)
    expr = F.lit(fix(CARRIER_OTHER))
    for name, code in reversed(CARRIER_CODES):
        expr = F.when(trimmed == name, F.lit(fix(code))).otherwise(expr)
    return _one(expr)


def keyword_words(c: Column | str = "keywords") -> Column:
    """Distinct pieces of the pipe-separated list whose UTF-16 length is within bounds."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.array_distinct(split_keep_empty(col, r"\|"))
    return F.filter(
        pieces,
        lambda w: utf16_length(w).between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH),
    )


def keyword_tags(c: Column | str = "keywords", stop_words: Sequence[str] | None = None) -> Column:
    """'K' + each surviving keyword; NULL keywords give 'K未知', '' gives nothing.

    ``stop_words`` is held in the plan as a hash set, so the cost of a keyword
    doesn't depend on the length of the list.
    """
    col = F.col(c) if isinstance(c, str) else c
    words = keyword_words(col)
    if stop_words:
        stop = sorted(set(stop_words))
        words = F.filter(words, lambda w: ~w.isin(stop))
    tagged = F.transform(words, lambda w: F.concat(F.lit("K"), w))
    return F.when(col.isNull(), F.array(F.lit(UNKNOWN_KEYWORDS_TAG))).otherwise(tagged)


def region_tags(province: Column | str = "provincename", city: Column | str = "cityname") -> Column:
    p = F.col(province) if isinstance(province, str) else province
    cty = F.col(city) if isinstance(city, str) else city
    return F.concat(
        optional_item(not_blank(p), F.concat(F.lit("ZP"), p)),
        optional_item(not_blank(cty), F.concat(F.lit("ZC"), cty)),
    )


def business_area_tags(business: Column, normalize: bool = False) -> Column:
    """'Q' + the whole area text, not split; no area gives the bare 'Q' (none with ``normalize``)."""
    text = F.coalesce(business, F.lit(""))
    tag = F.concat(F.lit("Q"), text)
    if normalize:
        return optional_item(text != "", tag)
    return _one(tag)


def merge_tags(*tag_arrays: Column) -> Column:
    """Union of several taggers' outputs: distinct and sorted ascending.

    Taggers return arrays without NULL elements (the built-in ones never
    produce NULL tags), so no compaction pass is needed.
    """
    return F.array_sort(F.array_distinct(F.concat(*tag_arrays)))
