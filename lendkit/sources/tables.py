"""Parquet readers with declared schemas for the three loan tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendkit.schema import APPLICATION_SCHEMA, HISTORY_SCHEMA, HISTORY_TEXT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_loan_history(spark: SparkSession, path: str) -> DataFrame:
    """The typed loan history (13 columns), read with its declared schema."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_history_text(spark: SparkSession, path: str) -> DataFrame:
    """The raw text export of past applications: 13 text columns."""
    return spark.read.schema(HISTORY_TEXT_SCHEMA).parquet(path)


def read_applications(spark: SparkSession, path: str) -> DataFrame:
    """Form posts: id, two timestamps and the seven raw form strings."""
    return spark.read.schema(APPLICATION_SCHEMA).parquet(path)
