"""App dictionary, stop list and app-name store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import apps
from bidlens.plans import inputs
from bidlens.sinks.files import read_newest_version, write_new_version
from bidlens.workspace import run_dir


def app_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id from the dictionary file, the latest line winning."""
    return inputs.dictionary(spark, data_dir)


def stop_words_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword stop list as a set of exact words."""
    return inputs.stop_words(spark, data_dir)


def app_dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids the dictionary names in more than one way."""
    return apps.dictionary_conflicts(inputs.dictionary_lines(spark, data_dir))


def publish_app_dictionary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upserts the dictionary into the app-name store, written as a new store version.

    With ``store_root``, the newest version there is updated; the stored table
    starts the first one.
    """
    root = store_root or f"{run_dir(spark, 'publish_app_dictionary')}/app_store"
    store = read_newest_version(spark, root, inputs.app_store(spark, data_dir))
    published = apps.publish_app_dictionary(store, inputs.dictionary(spark, data_dir))
    return write_new_version(published, root)


def app_name_history(spark: SparkSession, data_dir: str, history_root: str | None = None) -> DataFrame:
    """Every name an app id has had, with the dictionary lines that started and ended it.

    With ``history_root``, the newest history there goes on with the lines
    that are new; the stored table starts the first one.
    """
    root = history_root or f"{run_dir(spark, 'app_name_history')}/history"
    history = read_newest_version(spark, root, apps.first_name_history(inputs.app_store(spark, data_dir)))
    return write_new_version(apps.extend_name_history(history, inputs.dictionary_lines(spark, data_dir)), root)


def app_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What publishing the dictionary would change in the store."""
    return apps.app_store_changes(inputs.app_store(spark, data_dir), inputs.dictionary(spark, data_dir))


def unknown_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids of the log that the dictionary lacks, with their traffic."""
    return apps.unknown_app_ids(inputs.log(spark, data_dir), inputs.dictionary(spark, data_dir))
