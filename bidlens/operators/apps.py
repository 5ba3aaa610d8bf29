"""App names: filling blank names from the dictionary or the store, and maintaining both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.text import not_blank

# Default names of an app the dictionary does not know (two spellings are in use).
UNKNOWN_APP_FROM_DICTIONARY = "未知appname"
UNKNOWN_APP_FROM_STORE = "未知appName"


def _lookup(log: DataFrame, names: DataFrame) -> DataFrame:
    side = names.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"))
    return log.join(side, log["appid"] == side["_dict_appid"], "left").drop("_dict_appid")


def with_dictionary_name(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds ``_dict_name``: the dictionary name of the row's exact appid (NULL when missing).

    The dictionary is unique on appid, so the row count is unchanged.
    """
    return _lookup(log, dictionary)


def filled_name(dict_name: Column, default: str, empty_mapped_is_missing: bool) -> Column:
    """The row's own name when not blank, else the mapped name, else ``default``."""
    mapped = F.nullif(dict_name, F.lit("")) if empty_mapped_is_missing else dict_name
    own = F.when(not_blank("appname"), F.col("appname"))
    return F.coalesce(own, mapped, F.lit(default))


def fill_app_name(log: DataFrame, dictionary: DataFrame, default: str = UNKNOWN_APP_FROM_DICTIONARY) -> DataFrame:
    """Blank names take the dictionary name, even ''; unknown ids get ``default``."""
    joined = with_dictionary_name(log, dictionary)
    return joined.withColumn("appname", filled_name(F.col("_dict_name"), default, False)).drop("_dict_name")


def fill_app_name_from_store(log: DataFrame, store: DataFrame, default: str = UNKNOWN_APP_FROM_STORE) -> DataFrame:
    """Blank names take the stored name unless it is NULL or ''; otherwise ``default``."""
    joined = with_dictionary_name(log, store)
    return joined.withColumn("appname", filled_name(F.col("_dict_name"), default, True)).drop("_dict_name")


def filter_has_app(log: DataFrame) -> DataFrame:
    """Rows whose appid is neither NULL nor ''."""
    return log.where(not_blank("appid"))


def publish_app_dictionary(store: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Upsert: dictionary ids take the dictionary name; store-only ids keep theirs.

    Idempotent: publishing the same dictionary again gives the same store.
    """
    updates = dictionary.select("appid", "appname")
    kept = store.select("appid", "appname").join(updates.select("appid"), "appid", "left_anti")
    return kept.unionByName(updates)


def first_name_history(store: DataFrame) -> DataFrame:
    """The store's names as the first period of every app id. No line has started or ended them yet."""
    line = F.lit(None).cast("long")
    return store.select("appid", F.lit(1).alias("version"), "appname", line.alias("from_line"), line.alias("to_line"))


def extend_name_history(history: DataFrame, entries: DataFrame) -> DataFrame:
    """The history (appid, version, appname, from_line, to_line) after further dictionary lines.

    A line with another name than the current one ends that name's period and
    starts a new one. Line numbers go on from run to run. Lines up to the last
    one that changed a name are taken as applied; those after it changed nothing.
    """
    applied = history.agg(F.max(F.greatest("from_line", "to_line"))).first()[0]
    new_lines = entries if applied is None else entries.where(F.col("position") > applied)
    lines = new_lines.select("appid", "appname", F.col("position").cast("long").alias("line"))
    current = history.where(F.col("to_line").isNull()).withColumn("line", F.lit(None).cast("long"))
    in_order = Window.partitionBy("appid").orderBy(F.col("line").asc_nulls_first())
    named = current.drop("to_line").unionByName(lines, allowMissingColumns=True).withColumn("_before", F.lag(F.struct("appname")).over(in_order))
    started = named.where(F.col("_before").isNull() | ~F.col("_before.appname").eqNullSafe(F.col("appname")))
    periods = started.select(
        "appid",
        (F.coalesce(F.first("version").over(in_order), F.lit(1)) + F.row_number().over(in_order) - 1).alias("version"),
        "appname", F.coalesce("line", "from_line").alias("from_line"), F.lead("line").over(in_order).alias("to_line"),
    )
    return history.where(F.col("to_line").isNotNull()).unionByName(periods)


def app_store_changes(store: DataFrame, dictionary: DataFrame) -> DataFrame:
    """What publishing would change: 'added' ids and 'renamed' ids (NULL differs from any name)."""
    # A marker column tells a missing id apart from a stored NULL name.
    s = store.select("appid", F.col("appname").alias("old_name"), F.lit(True).alias("_present"))
    d = dictionary.select("appid", F.col("appname").alias("new_name"))
    joined = d.join(s, "appid", "left")
    change = F.when(F.col("_present").isNull(), F.lit("added")).when(
        ~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
    return joined.select("appid", change.alias("change"), "old_name", "new_name").where(F.col("change").isNotNull())


def dictionary_conflicts(entries: DataFrame) -> DataFrame:
    """App ids named in more than one way, with their sorted names and the winning name."""
    return (
        entries.groupBy("appid")
        .agg(
            F.array_sort(F.collect_set("appname")).alias("names"),
            F.max_by("appname", "position").alias("winning_name"),
        )
        .select("appid", F.size("names").cast("long").alias("name_count"), "names", "winning_name")
        .where(F.col("name_count") >= 2)
    )


def unknown_app_ids(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """App ids of the log the dictionary lacks, with their events and named events."""
    known = dictionary.select("appid")
    return (
        filter_has_app(log)
        .join(known, "appid", "left_anti")
        .groupBy("appid")
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_if(not_blank("appname")).alias("named_count"))
    )
