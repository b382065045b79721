"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

TABLES = ("covid_deaths", "covid_vaccinations", "housing_sales", "hotels_2018", "hotels_2019",
          "hotels_2020", "market_segments", "meal_costs", "movies", "listing_pages", "raw_listings",
          "staff_rows")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


# Types that count as equal: Spark's names, then DuckDB's.
FAMILIES = {
    "integer": ("tinyint smallint int bigint decimal", "TINYINT SMALLINT INTEGER BIGINT HUGEINT DECIMAL NUMBER"),
    "float": ("float double", "FLOAT DOUBLE"), "text": ("string", "VARCHAR STRING"), "flag": ("boolean", "BOOLEAN BOOL"),
    "day": ("date", "DATE"), "time": ("timestamp timestamp_ntz", "TIMESTAMP DATETIME TIMESTAMP_NS"), "list": ("array", "LIST"),
}


def _family(name: str, side: int) -> str:
    word = "LIST" if name.endswith("[]") else re.match(r"\w+", name)[0]
    return next((family for family, names in FAMILIES.items() if word in names[side].split()), word)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.isdir(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall(), [_family(str(d[1]), 1) for d in cur.description]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x)))
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, base: str, sql: str) -> None:
    """Assert that ``spark_df`` and ``sql`` give the same columns, kinds of types and rows.

    Where ``sql`` orders its result, the values ordered by come in the same order too.
    """
    cols, expected, families = duckdb_rows(base, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    assert [_family(t, 0) for _, t in spark_df.dtypes] == families, (spark_df.dtypes, families)
    if order := re.search(r"order\s+by([^()]*)\Z", sql, re.I):
        names = [part.split()[0].lower() for part in re.split(r"\blimit\b", order[1], flags=re.I)[0].split(",")]
        at = [[c.lower() for c in cols].index(n) for n in names]
        assert all(_close(g[i], e[i]) for g, e in zip(got, exp) for i in at), f"not ordered by {names}"
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
