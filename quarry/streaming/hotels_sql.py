"""Reference SQL (DuckDB dialect) for the hotel revenue stream: the batch report."""

from quarry.plans.hotels_sql import HOTEL_REVENUE_SQL

HOTEL_REVENUE_STREAM_SQL = HOTEL_REVENUE_SQL
