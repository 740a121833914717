"""Readers for the raw tables, batch and streaming, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import prepare
from eventide.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet under ``base_dir``."""
    prepare(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def table_files(base_dir: str, name: str) -> str:
    """A pattern for the table's path, as a stream reads a single file only by pattern."""
    return f"{base_dir.rstrip('/')}/{{{name}}}.parquet"


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one raw table as a stream, in batches
    of at most so many files or about so many bytes."""
    prepare(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)
