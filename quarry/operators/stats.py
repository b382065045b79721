"""Column profiles, category codes and correlation matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import BROADCAST_MAX_ROWS
from quarry.operators.numbering import number_within_groups
from quarry.session import checkpoint_root

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its declared type and the fraction of missing values.

    Missing means NULL, or NaN in a floating column.  One pass over the
    table computes every column's share; the result has one row per column.
    """
    fields = df.schema.fields
    aggs = []
    for f in fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(f.name)
        aggs.append(F.avg(missing.cast("double")).alias(f"m{len(aggs)}"))
    shares = df.agg(*aggs)
    stacked = shares.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"m{i}").alias("missing_fraction"))
        for i, f in enumerate(fields)])).alias("p")).select("p.*")
    return stacked


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` as rows ``(col_a, col_b, r)``.

    Each pair uses the rows where both values are present (NaN counts as
    missing).  A column without missing values has one variance for all its
    pairs; others get theirs on the rows of each pair.  Variances and
    covariances are running moments, exact for constant columns and stable
    for large values, combined on every task before one final row.
    A constant column, or fewer than two rows, gives NULL; the diagonal is
    exactly 1 where the column varies.  The lower triangle mirrors the upper.

    The pair expressions are handed to Spark as SQL text in one call each,
    which keeps planning fast for wide tables.
    """
    cols = columns or numeric_columns(df)
    clean = df.selectExpr(*[f"CASE WHEN NOT isnan(CAST({_q(c)} AS DOUBLE)) THEN CAST({_q(c)} AS DOUBLE) END "
                            f"AS c{i}" for i, c in enumerate(cols)])
    counts = clean.selectExpr("count(*) AS n", *[f"count(c{i}) AS n{i}" for i in range(len(cols))]).first()
    full = [counts[f"n{i}"] == counts["n"] for i in range(len(cols))]
    moments: dict[str, str] = {}  # aggregate expression -> its name

    def moment(expression: str) -> str:
        return moments.setdefault(expression, f"m{len(moments)}")

    def variance(i: int, other: int) -> str:
        return moment(f"var_pop(c{i})" if full[other] or i == other else f"var_pop(CASE WHEN c{other} IS NOT NULL THEN c{i} END)")

    entries = []
    for i, a in enumerate(cols):
        for j, b in list(enumerate(cols))[i:]:
            vx, vy = variance(i, j), variance(j, i)
            value = "1.0D" if i == j else (
                f"least(greatest({moment(f'covar_pop(c{i}, c{j})')} / (sqrt({vx}) * sqrt({vy})), -1.0D), 1.0D)")
            r = f"CASE WHEN {vx} > 0 AND {vy} > 0 THEN {value} END"
            for x, y in {(a, b): 0, (b, a): 0}:
                entries.append(f"named_struct('col_a', {_text(x)}, 'col_b', {_text(y)}, 'r', {r})")
    sums = clean.selectExpr(*[f"{expression} AS {name}" for expression, name in moments.items()])
    return sums.selectExpr(f"inline(array({', '.join(entries)}))")


def strong_pairs(pairs: DataFrame, lo: float = 0.5, hi: float = 1.0) -> DataFrame:
    """Pairs of different columns with ``lo <= r < hi``, ordered by r ascending."""
    return (pairs.where((F.col("col_a") != F.col("col_b")) & (F.col("r") >= lo) & (F.col("r") < hi))
            .orderBy("r", "col_a", "col_b"))


def category_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Dictionary ``(column_name, value, code)`` of the given text columns.

    ``code`` is the 0-based rank of a value among its column's distinct
    non-NULL values in code-point order.  Distinct values are found with an
    aggregate; ranks come from the skew-safe numbering, so a near-unique
    column does not gather in one task.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("e")).select("e.*")
    values = stacked.where(F.col("value").isNotNull()).distinct()
    coded = number_within_groups(values, ["column_name"], ["value"], name="code", start=0)
    return coded.select("column_name", "value", F.col("code").cast("int").alias("code"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def encode_categories(df: DataFrame, codes: DataFrame, columns: list[str],
                      max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Replace each text column by its code (-1 for NULL), keeping column order.

    The dictionary sizes are counted in one small aggregate (one row per
    column); a column's dictionary is broadcast only when it is within the
    bound, otherwise its join is a shuffle.
    """
    sizes = {r["column_name"]: r["n"] for r in
             codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    coded = {}
    for c in columns:
        dim = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__c_{c}"))
        if sizes.get(c, 0) <= max_broadcast_rows:
            dim = F.broadcast(dim)
        out = out.join(dim, out[c].cast("string") == dim[f"__v_{c}"], "left")
        coded[c] = F.coalesce(F.col(f"__c_{c}"), F.lit(-1)).alias(c)
    return out.select(*[coded.get(c, F.col(c)) for c in df.columns])
