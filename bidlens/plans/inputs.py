"""Loading the stored inputs of a data folder into the frames the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.sources.dictionary import dictionary_entries, load_app_dictionary, load_stop_words
from bidlens.sources.raw_log import parse_csv_lines, parse_text_lines
from bidlens.sources.tables import read_table


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log."""
    return read_table(spark, data_dir, "ad_events")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_log_lines")


def raw_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines through the text ingest (complete lines, '' kept, bad numbers 0)."""
    return parse_text_lines(raw_lines(spark, data_dir), carry=["line_id", "file_name"])


def raw_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines through the CSV ingest (empty and malformed fields NULL)."""
    return parse_csv_lines(raw_lines(spark, data_dir), carry=["line_id", "file_name"])


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_app_dictionary(read_table(spark, data_dir, "app_dict_lines"))


def dictionary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary_entries(read_table(spark, data_dir, "app_dict_lines"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stop_words(read_table(spark, data_dir, "stop_words"))


def app_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_store")


def area_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_cache")


def geocoder_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocoder_responses")
