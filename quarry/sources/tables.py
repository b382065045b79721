"""Reading the raw tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(base: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base``.  Projections and filters applied
    later are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_location(base, name))


def stream_location(base: str, name: str) -> str:
    """A glob matching exactly the Parquet file of table ``name``.

    File stream sources watch a folder or a glob, not a single file; the
    one-character class makes a glob that matches only this table.
    """
    return f"{base.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Read table ``name`` (or every table matching ``pattern``) as a file stream."""
    path = f"{base.rstrip('/')}/{pattern}" if pattern else stream_location(base, name)
    schema = spark.read.parquet(table_location(base, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
