"""Reading the input tables, as batch DataFrames or as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickframe.schemas import TABLE_SCHEMAS
from tickframe.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` (``<name>.parquet``) with its fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream: a folder of Parquet files, or one Parquet file.

    New files dropped into the folder are picked up in later micro-batches,
    which is how a log segment landing in storage behaves.  A single-file
    table is read as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)
