"""Published tables: in a relational database over JDBC, or in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.catalog import create_table, insert_select

URL_CONF = "spark.quarry.jdbc.url"


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> str:
    """Drop ``table`` and load ``df`` into it; returns ``'OK'``.

    The overwrite mode issues the drop and create; executors write their
    partitions in parallel.  Errors are raised, not turned into a status.
    """
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})
    return "OK"


def publish_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> str:
    """Drop ``table`` and load ``df`` into it; returns ``'OK'``.

    The table lives in the database that ``spark.quarry.jdbc.url`` names;
    without one it is a catalog table stored at ``location``.  A rerun
    leaves one copy.  ``df`` must not read the table that it replaces.
    """
    if url := spark.conf.get(URL_CONF, None):
        return replace_jdbc_table(df, url, table)
    create_table(spark, table, df.schema, location)
    insert_select(spark, table, df, overwrite=True)
    return "OK"


def published_table(spark: SparkSession, table: str) -> DataFrame:
    """The table as ``publish_table`` left it, read back from where it lives."""
    url = spark.conf.get(URL_CONF, None)
    return spark.read.jdbc(url, table) if url else spark.table(table)
