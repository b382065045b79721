"""CSV and dated snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole cells that spreadsheet-style CSV readers take as missing.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "n/a", "<NA>")

_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             text_only: bool = False, missing: tuple[str, ...] = MISSING_MARKERS) -> DataFrame:
    """Read a header CSV; cells may hold commas, quotes and newlines.

    With ``schema`` the types are fixed; otherwise they are inferred (or
    every column is text when ``text_only``).  Whole cells equal to one of
    ``missing`` read as NULL.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif not text_only:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    fixes = {f.name: F.when(~F.col(f.name).isin(list(missing)), F.col(f.name))
             for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(fixes) if fixes else df


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV output at ``path`` (header, no index, padding kept)."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_snapshot(df: DataFrame, path: str, partition_cols=("run_date",)) -> None:
    """Write ``df`` partitioned by ``partition_cols``; a rerun replaces only the
    partitions it writes, leaving other dates untouched.

    Rows are gathered by partition first and shared out by size, so the
    number of files follows the amount of data, not that of tasks.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_csv_snapshot(df: DataFrame, path: str, partition_cols=("run_date",)) -> None:
    """Like ``write_snapshot``, as CSV with a header; every cell is quoted, so its text survives as it is."""
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).options(**_CSV_OPTIONS, quoteAll=True).csv(path))


def read_snapshot(spark: SparkSession, path: str, run_date: str, shards=(1, 2), stamped: bool = False) -> DataFrame:
    """Every shard of one run date; a missing shard is an error.

    With ``stamped``, the snapshot is laid out by the date's stamp in file
    names (``file_stamp``, such as 03.10.2023), and ``run_date`` is one.
    """
    rows = spark.read.parquet(path)
    df = rows.where(F.col("file_stamp") == run_date if stamped else F.col("run_date") == F.lit(run_date).cast("date"))
    present = {r[0] for r in df.select("shard").distinct().collect()}
    missing = sorted(set(shards) - present)
    if missing:
        raise ValueError(f"run date {run_date} lacks shard(s) {missing}")
    return df


def write_rejects(df: DataFrame, path: str, column: str = "url",
                  header: str = "sites not open") -> bool:
    """Write the reject list as CSV only when it has rows; return whether it did."""
    if df.isEmpty():
        return False
    write_csv(df.select(F.col(column).alias(header)), path)
    return True
