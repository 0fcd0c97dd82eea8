"""Streaming reads of the circulation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanshelf.sources.tables import SCHEMAS


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder, or a glob; a path naming a single file
    (such as ``issues.parquet``) becomes a glob that matches just that file.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of appended Parquet files, with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))
