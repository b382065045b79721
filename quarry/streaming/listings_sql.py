"""Reference SQL (DuckDB dialect) for the streams over landed listing shards.

The clean-up stream applies the batch rules to on-time shards, without
requiring both shards of a date.
"""

from quarry.plans.listings_sql import CLEAN_LISTINGS_SQL, clean_rows_sql

CLEAN_LISTINGS_STREAM_SQL = clean_rows_sql("landed_at < CAST(run_date + INTERVAL 2 DAY AS TIMESTAMP)")

LATE_SHARD_BACKFILL_SQL = f"""
SELECT run_date, strftime(run_date, '%m.%d.%Y') AS file_stamp, * EXCLUDE (run_date)
FROM (FROM ({CLEAN_LISTINGS_SQL}) EXCEPT ALL FROM ({CLEAN_LISTINGS_STREAM_SQL}))
WHERE run_date IN (SELECT run_date FROM raw_listings WHERE landed_at >= run_date + INTERVAL 2 DAY)
"""

MISSING_SHARD_ALERTS_SQL = """
SELECT d.run_date, s.shard, CAST(d.run_date + INTERVAL 2 DAY AS DATE) AS due
FROM (SELECT DISTINCT run_date FROM raw_listings) d, (VALUES (1), (2)) s(shard)
WHERE (SELECT max(landed_at) FROM raw_listings) >= d.run_date + INTERVAL 2 DAY
  AND NOT EXISTS (SELECT 1 FROM raw_listings r WHERE r.run_date = d.run_date AND r.shard = s.shard AND r.landed_at < d.run_date + INTERVAL 2 DAY)
"""
