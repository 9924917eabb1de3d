"""Readers for the typed tables under a data folder (one Parquet table each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookingscope.sources.lines import read_lines_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def booking_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines_table(spark, table_path(data_dir, "booking_log_lines"))


def stay_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines_table(spark, table_path(data_dir, "stay_log_lines"))


def count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines_table(spark, table_path(data_dir, "count_files"))


def hotel_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_searches")


def destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "destinations")
