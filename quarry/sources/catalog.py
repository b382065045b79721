"""Typed tables, temporary tables and views in the session catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ddl(schema: T.StructType | str) -> str:
    if isinstance(schema, str):
        return schema
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS`` for a catalog table or a temporary view."""
    if spark.catalog.tableExists(name) and any(
            t.name == name and t.isTemporary for t in spark.catalog.listTables()):
        spark.catalog.dropTempView(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_table(spark: SparkSession, name: str, schema: T.StructType | str, location: str) -> DataFrame:
    """Drop and recreate an empty typed Parquet table stored at ``location``.

    Declared ``VARCHAR(n)`` lengths are enforced on insert.  Any rows left at
    ``location`` by an earlier run are replaced by the next overwrite insert.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def _limited(field: T.StructField) -> Column:
    """A column of a temporary table, refusing text beyond its declared length (spaces at the end are cut)."""
    column, length = F.col(field.name), field.metadata.get("length")
    if length:
        kept = F.when(F.length(column) <= length, column).otherwise(F.rpad(F.rtrim(column), length, " "))
        column = F.when(column.isNull() | (F.length(F.rtrim(column)) <= length), kept).otherwise(
            F.raise_error(F.lit(f"text in {field.name} exceeds varchar({length})")))
    return column.alias(field.name, metadata=field.metadata)


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df``'s columns by position to ``schema`` (names and types)."""
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def insert_select(spark: SparkSession, name: str, df: DataFrame, overwrite: bool = False) -> DataFrame:
    """``INSERT INTO name SELECT ...``: append ``df`` by position, cast to the table's types.

    Works for catalog tables and for temporary tables made with
    ``create_temp_table`` (whose view is rebound to the union).
    """
    target = spark.table(name)
    rows = cast_to(df, target.schema)
    if _is_temp(spark, name):
        fitting = rows.select(*map(_limited, target.schema.fields))
        combined = fitting if overwrite else target.unionByName(fitting)
        combined = combined.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in target.schema.fields])
        combined.createOrReplaceTempView(name)
    else:
        rows.write.insertInto(name, overwrite=overwrite)
    return spark.table(name)


def _is_temp(spark: SparkSession, name: str) -> bool:
    return any(t.name == name and t.isTemporary for t in spark.catalog.listTables())


def create_temp_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """An empty typed session table (a temporary view) that inserts rebind.

    Declared lengths of ``VarcharType`` fields are enforced on insert, as in
    other tables.
    """
    fields = [T.StructField(f.name, T.StringType(), metadata={"length": f.dataType.length}) if isinstance(f.dataType, T.VarcharType) else f
              for f in schema.fields]
    spark.createDataFrame([], T.StructType(fields)).createOrReplaceTempView(name)
    return spark.table(name)


def insert_values(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """``INSERT ... VALUES``: rows given as text are cast to the table's types."""
    target = spark.table(name)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in target.schema.fields])
    df = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], text)
    return insert_select(spark, name, df)


def create_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as a named view, evaluated again on each read."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def named_subquery(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """A CTE: optionally rename its columns by position."""
    return df.toDF(*columns) if columns else df
