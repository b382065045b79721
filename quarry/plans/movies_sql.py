"""Reference SQL (DuckDB dialect) for the movie analyses.

The correlation references are built from the column lists: one scalar
``corr`` per ordered pair, NULL where a column does not vary.
"""

from quarry.plans.movies import NUMERIC_COLUMNS, PREPARED_COLUMNS, TEXT_COLUMNS

# Columns of the raw movie table with their declared types.
_RAW = [("name", "string"), ("rating", "string"), ("genre", "string"), ("year", "bigint"),
        ("released", "string"), ("score", "double"), ("votes", "double"), ("director", "string"),
        ("writer", "string"), ("star", "string"), ("country", "string"), ("budget", "double"),
        ("gross", "double"), ("company", "string"), ("runtime", "double")]


def _complete(col: str, typ: str) -> str:
    return f"{col} IS NOT NULL" + (f" AND NOT isnan({col})" if typ == "double" else "")


_PREPARED = (
    "(SELECT name, rating, genre, year, released, score, votes, director, writer, star, country, "
    "CAST(trunc(budget) AS BIGINT) AS budget, CAST(trunc(gross) AS BIGINT) AS gross, company, runtime, "
    "substr(CASE WHEN strpos(released, ', ') > 0 THEN split_part(released, ', ', -1) ELSE released END, 1, 4) "
    "AS yearcorrect FROM movies WHERE " + " AND ".join(_complete(c, t) for c, t in _RAW) + ")")


def _corr(columns: list[str], source: str) -> str:
    rows = []
    for a in columns:
        for b in columns:
            va, vb = f"var_pop(CAST({a} AS DOUBLE))", f"var_pop(CAST({b} AS DOUBLE))"
            if a == b:
                r = f"CASE WHEN {va} > 0 THEN 1.0 END"
            else:
                r = f"CASE WHEN {va} > 0 AND {vb} > 0 THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END"
            rows.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, (SELECT {r} FROM {source}) AS r")
    return " UNION ALL ".join(rows)


_CODES = (
    "codes AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY value) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT * FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM prepared "
                         f"WHERE {c} IS NOT NULL" for c in TEXT_COLUMNS) + ")))")

_ENCODED = ("encoded AS (SELECT " + ", ".join(
    f"(SELECT code FROM codes k WHERE k.column_name = '{c}' AND k.value = p.{c}) AS {c}"
    if c in TEXT_COLUMNS else c for c in PREPARED_COLUMNS) + " FROM prepared p)")

PREPARE_MOVIES_SQL = f"SELECT * FROM {_PREPARED} ORDER BY gross DESC"

TOP_GROSSING_MOVIES_SQL = f"SELECT * FROM {_PREPARED} ORDER BY gross DESC LIMIT 5"

MOVIE_CATEGORY_CODES_SQL = f"WITH prepared AS {_PREPARED}, {_CODES} SELECT * FROM codes"

MOVIE_NUMERIC_CORRELATIONS_SQL = f"WITH prepared AS {_PREPARED} {_corr(NUMERIC_COLUMNS, 'prepared')}"

MOVIE_ENCODED_CORRELATIONS_SQL = (f"WITH prepared AS {_PREPARED}, {_CODES}, {_ENCODED} "
                                  + _corr(PREPARED_COLUMNS, "encoded"))

MOVIE_STRONG_PAIRS_SQL = (f"SELECT * FROM ({MOVIE_ENCODED_CORRELATIONS_SQL}) "
                          "WHERE col_a <> col_b AND r >= 0.5 AND r < 1.0 ORDER BY r")

MOVIE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    f"avg(CASE WHEN {c} IS NULL{f' OR isnan({c})' if t == 'double' else ''} THEN 1.0 ELSE 0.0 END) "
    f"AS missing_fraction FROM movies" for c, t in _RAW)
