"""Tagging events: applying a list of taggers and merging their tags per event.

The stop list is held in the plan as one hash set, whatever its length, so
tagging is a pure projection inside the scan stage, in batches and on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions import tags as T
from bidlens.operators.apps import UNKNOWN_APP_FROM_STORE, filled_name, with_dictionary_name

def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The distinct stop words. People write this list, so it doesn't grow with the log."""
    return [row[0] for row in stop_words.select("word").where(F.col("word").isNotNull()).distinct().collect()]


def builtin_taggers(app_name: Column, stop_words: Sequence[str] | None, normalize: bool = False) -> list[Column]:
    """The built-in taggers of an event: slot, app, channel, device, keyword and region tags.

    ``normalize`` trims the network name before matching and drops the
    trailing space of network and carrier codes.
    """
    return [
        T.ad_slot_type_tags(),
        T.ad_slot_name_tags(),
        T.app_tags(app_name),
        T.channel_tags(),
        T.os_tags(),
        T.network_tags(normalize=normalize),
        T.carrier_tags(normalize=normalize),
        T.keyword_tags("keywords", stop_words),
        T.region_tags(),
    ]


def tag_events(log: DataFrame, taggers: Sequence[Column], out: str = "tags") -> DataFrame:
    """Applies taggers (each an array<string> column) and merges them per event."""
    return log.withColumn(out, T.merge_tags(*taggers))


def event_tags(log: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
               out: str = "tags", extra: Sequence[Column] = (), normalize: bool = False) -> DataFrame:
    """Adds the merged, sorted tags of every event (one output row per input row)."""
    named = with_dictionary_name(log, dictionary)
    app_name = filled_name(F.col("_dict_name"), UNKNOWN_APP_FROM_STORE, False)
    taggers = builtin_taggers(app_name, stop_word_list(stop_words), normalize=normalize)
    return tag_events(named, taggers + list(extra), out).drop("_dict_name")


def keyword_tags(log: DataFrame, stop_words: DataFrame, out: str = "tags") -> DataFrame:
    """Adds sorted keyword tags per event."""
    return log.withColumn(out, F.array_sort(T.keyword_tags("keywords", stop_word_list(stop_words))))
