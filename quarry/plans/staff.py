"""Loading text-valued staff rows into typed tables.

Rows arrive as text and are cast to the declared column types on insert:
an id such as '001' becomes 1, and a salary reads as an integer (spaces
ignored, '' is 0, other non-integer text NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import parse_integer, sql_equals
from quarry.operators.stats import checkpointed
from quarry.session import table_path
from quarry.sources.catalog import create_table, create_temp_table, insert_select, insert_values
from quarry.sources.tables import scan_table

TITLE_LENGTH = 100
STAFF_SCHEMA = T.StructType([
    T.StructField("EmployeeID", T.IntegerType()),
    T.StructField("Jobtitle", T.VarcharType(TITLE_LENGTH)),
    T.StructField("Salary", T.IntegerType()),
])
STAFF_DDL = f"EmployeeID int, Jobtitle varchar({TITLE_LENGTH}), Salary int"


def typed_staff(rows: DataFrame) -> DataFrame:
    """Staff text coerced to the table types, in table column order."""
    return rows.select(parse_integer("EmployeeID", "int").alias("EmployeeID"),
                       F.col("Jobtitle"),
                       parse_integer("Salary", "int").alias("Salary"))


def staff_tables_load(spark: SparkSession, base: str, temp_name: str = "staff",
                      permanent_name: str = "staff_permanent") -> DataFrame:
    """Fill a temporary and a permanent staff table, then copy the permanent rows across.

    Returns the temporary table, which then holds every input row.
    """
    rows = scan_table(spark, base, "staff_rows")
    create_temp_table(spark, temp_name, STAFF_SCHEMA)
    insert_select(spark, temp_name, typed_staff(rows.where(sql_equals("target", "temp"))))
    create_table(spark, permanent_name, STAFF_DDL, table_path(spark, permanent_name, base))
    insert_select(spark, permanent_name, typed_staff(rows.where(sql_equals("target", "permanent"))),
                  overwrite=True)
    insert_select(spark, temp_name, spark.table(permanent_name))
    return spark.table(temp_name)


# Corrections to the roster as they were written down: number, title and salary.
CORRECTIONS = [("001", "Analyst", "10000"), ("002", "Specialist", "20000"), ("003", "Analyst", "50000"), ("004", "Specialist", "25000")]


def fitting_staff(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed staff, one row for each number, and the rows that don't fit the table, as they were.

    Of rows with the same number, that with the smallest text of the number counts.
    """
    number = F.when(F.col("EmployeeID").rlike(r"\A[0-9]+\z"), F.col("EmployeeID").try_cast("int"))
    salary = parse_integer("Salary", "int")
    fits = (number.isNotNull() & (F.coalesce(F.length("Jobtitle"), F.lit(0)) <= TITLE_LENGTH)
            & (F.col("Salary").isNull() | salary.isNotNull()))
    typed = (rows.where(fits).groupBy(number.alias("number"))
             .agg(F.min(F.struct("EmployeeID", "Jobtitle", salary.alias("Salary"))).alias("r"))
             .select(F.col("number").alias("EmployeeID"), "r.Jobtitle", "r.Salary"))
    return typed, rows.where(~fits)


def staff_roster_corrections(spark: SparkSession, base: str, table: str = "staff_roster",
                             corrections: list[tuple] = CORRECTIONS) -> DataFrame:
    """Load all staff into a typed table, set aside what doesn't fit, then insert or update the ``corrections``.

    The table is made anew on every run, so running again leaves the same rows.
    """
    typed, unfit = fitting_staff(scan_table(spark, base, "staff_rows"))
    unfit.write.mode("overwrite").parquet(table_path(spark, f"{table}_set_aside", base))
    create_table(spark, table, STAFF_DDL, table_path(spark, table, base))
    insert_select(spark, table, typed, overwrite=True)
    create_temp_table(spark, f"{table}_corrections", STAFF_SCHEMA)
    new = insert_values(spark, f"{table}_corrections", corrections)
    others = spark.table(table).join(F.broadcast(new), "EmployeeID", "left_anti")  # the corrections are written by hand, so few
    insert_select(spark, table, checkpointed(others.unionByName(new)), overwrite=True)
    return spark.table(table)
