"""Reference SQL (DuckDB dialect) for the vaccination running totals stream."""

VACCINATION_RUNNING_TOTALS_STREAM_SQL = """
WITH days AS (
  SELECT location, date,
         CAST(sum(CASE WHEN trim(new_vaccinations, ' ') = '' THEN 0
                       WHEN regexp_full_match(trim(new_vaccinations, ' '), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(new_vaccinations, ' ') AS BIGINT) END) AS BIGINT) AS day_vaccinations
  FROM (SELECT DISTINCT * FROM covid_vaccinations) GROUP BY location, date)
SELECT location, date, day_vaccinations,
       CAST(sum(day_vaccinations) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM days
"""
