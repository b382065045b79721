"""Reference SQL (DuckDB dialect) for the jobs over landed listing rows.

DuckDB's regular expressions have ASCII-only ``\\b`` and ``\\d``, so word
boundaries and digits are spelt out with Unicode classes; a boundary after
a marker is written as the word character that must follow it.
"""

from quarry.functions.listing import (
    ADDRESS_PLACEHOLDERS, NEW_DEVELOPMENT_LABEL, NEW_DEVELOPMENT_TOKEN, STREET_MARKERS,
)

_WORD = r"[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}]"
_NON_WORD = r"[^\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}]"
_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, {_lit(f'^{_SPACE}+|{_SPACE}+$')}, '', 'g')"


def _label(col: str) -> str:
    pattern = f"^(?:.*{_NON_WORD})?{NEW_DEVELOPMENT_TOKEN}({_NON_WORD}|$)"
    return f"regexp_replace({col}, {_lit(pattern)}, {_lit(NEW_DEVELOPMENT_LABEL + chr(92) + '1')})"


def _address(col: str) -> str:
    out = col
    for phrase in ADDRESS_PLACEHOLDERS:
        out = f"replace({out}, {_lit(phrase)}, '')"
    for marker in STREET_MARKERS:
        out = f"regexp_replace({out}, {_lit(f'^(?:.*{_NON_WORD})?{marker} {_WORD}.*?, ')}, '')"
    return f"regexp_replace({out}, {_lit(r'^.*\p{Nd}.*?, ')}, '')"


def _area(col: str) -> str:
    return f"regexp_replace(translate({col}, ',', '.'), {_lit(r'.\p{Nd}{2}$')}, '')"


def _price(col: str) -> str:
    return f"translate({col}, ',', '.') || ',00'"


def clean_rows_sql(where: str, source: str = "raw_listings") -> str:
    """The clean-up rules over the landed rows that satisfy ``where``."""
    return f"""
SELECT run_date, property_type, bedroom, bathroom, {_area("area")} AS area, {_address("address")} AS address,
       coordinates, {_price("price")} AS price
FROM (SELECT DISTINCT run_date, {_label(_strip("property_type"))} AS property_type, bedroom, bathroom,
             {_strip("area")} AS area, address, coordinates, {_strip("price")} AS price
      FROM {source} WHERE {where})
"""


CLEAN_LISTINGS_SQL = clean_rows_sql(
    "run_date IN (SELECT run_date FROM raw_listings GROUP BY run_date "
    "HAVING bool_or(shard = 1) AND bool_or(shard = 2))")



def _csv_cells(source: str) -> str:
    """The text columns of ``source`` as they read from CSV: empty, NA and NaN cells are NULL."""
    fields = ("property_type", "bedroom", "bathroom", "area", "address", "coordinates", "price")
    return f"SELECT run_date, {', '.join(f"CASE WHEN {c} NOT IN ('', 'NA', 'NaN') THEN {c} END AS {c}" for c in fields)} FROM {source}"


DAILY_LISTING_CSV_SQL = _csv_cells("(" + clean_rows_sql(
    "run_date IN (SELECT run_date FROM raw_listings GROUP BY run_date HAVING bool_or(shard = 1) AND bool_or(shard = 2))",
    f"({_csv_cells('raw_listings')})") + ")")

LISTING_SNAPSHOT_CHECK_SQL = """
SELECT run_date, CAST(count(DISTINCT shard) AS INTEGER) AS shards, count(*) AS rows,
       [x FOR x IN [1, 2] IF NOT list_contains(list(shard), x)] AS missing_shards,
       len([x FOR x IN [1, 2] IF NOT list_contains(list(shard), x)]) = 0 AS complete
FROM raw_listings GROUP BY run_date
"""

PUBLISH_LISTINGS_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY run_date, shard, row_no) - 1 AS index, run_date, shard,
       property_type, bedroom, bathroom, area, address, coordinates, price
FROM raw_listings
"""

LISTING_PRICE_BY_CITY_SQL = f"""
SELECT run_date, CASE WHEN strpos(address, ', ') > 0 THEN split_part(address, ', ', -1) ELSE address END AS city,
       count(*) AS listings,
       min(nullif(TRY_CAST(replace(replace(price, '.', ''), ',', '.') AS DOUBLE), 0)) AS min_price,
       avg(nullif(TRY_CAST(replace(replace(price, '.', ''), ',', '.') AS DOUBLE), 0)) AS avg_price,
       max(nullif(TRY_CAST(replace(replace(price, '.', ''), ',', '.') AS DOUBLE), 0)) AS max_price
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY 1, 2
"""
