"""Reference SQL (DuckDB dialect) for the epidemic reports.

Each constant states in plain SQL what the job of the same name returns,
over the raw tables registered as views under their own names.  Tests run
both and compare.  Count text is read as in ``parse_integer``: surrounding
spaces ignored, '' is 0, a sign plus digits is its value, other text NULL.
"""


def _int(col: str, typ: str = "BIGINT") -> str:
    t = f"trim({col}, ' ')"
    return (f"(CASE WHEN {t} = '' THEN CAST(0 AS {typ}) "
            f"WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {typ}) END)")


def _pct(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100)"


COVID_DEATHS_LISTING_SQL = "SELECT * FROM covid_deaths ORDER BY location, date"

COVID_VACCINATIONS_LISTING_SQL = "SELECT * FROM covid_vaccinations ORDER BY location, date"

COVID_TIMELINE_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM covid_deaths ORDER BY location, date
"""

FATALITY_RATE_BY_LOCATION_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       {_pct("CASE WHEN trim(total_deaths, ' ') = '' THEN 0.0 ELSE TRY_CAST(trim(total_deaths, ' ') AS DOUBLE) END", "total_cases")} AS death_percentage
FROM covid_deaths WHERE ends_with(lower(location), 'sweden') ORDER BY location, date
"""

INFECTION_RATE_BY_LOCATION_SQL = f"""
SELECT location, date, total_cases, population, {_pct("total_cases", "population")} AS cases_percentage
FROM covid_deaths WHERE ends_with(lower(location), 'sweden') ORDER BY location, date
"""

PEAK_INFECTION_BY_LOCATION_SQL = """
SELECT location, population, max(total_cases) AS highestinfectioncount,
       max(total_cases / NULLIF(population, 0)) * 100 AS percent_population_infected
FROM covid_deaths GROUP BY location, population
ORDER BY percent_population_infected DESC NULLS LAST
"""

PEAK_INFECTION_FOR_LOCATION_SQL = """
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(total_cases / NULLIF(population, 0)) * 100 AS percent_population_infected
FROM covid_deaths WHERE ends_with(lower(location), 'sweden') GROUP BY location, population
ORDER BY highest_infection_count NULLS FIRST
"""

PEAK_INFECTION_BY_LOCATION_DATE_SQL = """
SELECT location, population, date, max(total_cases) AS highest_infection_count,
       max(total_cases / NULLIF(population, 0)) * 100 AS percent_population_infected
FROM covid_deaths GROUP BY location, population, date
ORDER BY highest_infection_count NULLS FIRST
"""

PEAK_DEATHS_BY_COUNTRY_SQL = f"""
SELECT location, max({_int("total_deaths", "INTEGER")}) AS totaldeathcount
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location
ORDER BY totaldeathcount DESC NULLS LAST
"""

PEAK_DEATHS_BY_AGGREGATE_SQL = f"""
SELECT location, max({_int("total_deaths", "INTEGER")}) AS totaldeathcount
FROM covid_deaths WHERE continent IS NULL GROUP BY location
ORDER BY totaldeathcount DESC NULLS LAST
"""

PEAK_DEATHS_BY_CONTINENT_SQL = f"""
SELECT continent, max({_int("total_deaths", "INTEGER")}) AS totaldeathcount
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent
ORDER BY totaldeathcount DESC NULLS LAST
"""

WORLD_DEATH_SUMMARY_SQL = f"""
SELECT total_cases, total_deaths, {_pct("total_deaths", "total_cases")} AS death_percentage
FROM (SELECT sum(new_cases) AS total_cases, CAST(sum({_int("new_deaths")}) AS BIGINT) AS total_deaths
      FROM covid_deaths WHERE continent IS NOT NULL)
"""

CONTINENT_DEATH_TOTALS_SQL = f"""
SELECT location, CAST(sum({_int("new_deaths")}) AS BIGINT) AS total_death_count
FROM covid_deaths
WHERE continent IS NULL
  AND lower(rtrim(location, ' ')) NOT IN ('world', 'upper middle income', 'high income',
      'lower middle income', 'european union', 'low income', 'international')
GROUP BY location ORDER BY total_death_count DESC NULLS LAST
"""

_PAIRS = f"""
SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
       CAST(sum({_int("v.new_vaccinations")}) OVER (PARTITION BY d.location ORDER BY d.date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling
FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
WHERE d.continent IS NOT NULL {{where}}
"""

VACCINATION_PROGRESS_SQL = f"""
SELECT continent, location, date, population, new_vaccinations, rolling AS RollingPeopleVaccinated,
       {_pct("rolling", "population")} AS percent_vaccinated
FROM ({_PAIRS.format(where="AND ends_with(lower(d.location), 'brazil')")})
"""

VACCINATION_PROGRESS_VIEW_SQL = f"""
SELECT continent, location, date, population, new_vaccinations, rolling AS rolling_people_vaccinated
FROM ({_PAIRS.format(where="")})
"""

VACCINATION_PROGRESS_TABLE_SQL = f"""
SELECT continent, location, date,
       CAST(round(population) AS DECIMAL(18,0)) AS population,
       CAST(CASE WHEN trim(new_vaccinations, ' ') = '' THEN 0
            ELSE TRY_CAST(trim(new_vaccinations, ' ') AS DECIMAL(38,10)) END AS DECIMAL(18,0)) AS new_vaccinations,
       CAST(rolling AS DECIMAL(18,0)) AS RollingPeopleVaccinated,
       {_pct("CAST(rolling AS DECIMAL(18,0))", "CAST(round(population) AS DECIMAL(18,0))")} AS percent_vaccinated
FROM ({_PAIRS.format(where="AND ends_with(lower(d.location), 'brazil')")})
"""

COVID_DEATHS_TYPED_SQL = f"""
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
       {_int("total_deaths")} AS total_deaths, {_int("new_deaths")} AS new_deaths,
       new_cases_smoothed, total_cases_per_million, reproduction_rate,
       {_int("icu_patients")} AS icu_patients, {_int("hosp_patients")} AS hosp_patients
FROM covid_deaths
"""

COUNTRY_EPIDEMIC_SUMMARY_SQL = f"""
WITH peaks AS (
  SELECT location, max(continent) AS continent, max(population) AS population,
         max(total_cases) AS highest_infection_count,
         max(total_cases / NULLIF(population, 0)) * 100 AS percent_population_infected,
         max({_int("total_deaths", "INTEGER")}) AS totaldeathcount
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location),
vacc AS (SELECT location, max(rolling) AS vaccinations FROM ({_PAIRS.format(where="")}) GROUP BY location)
SELECT p.continent, p.location, p.population, p.highest_infection_count, p.percent_population_infected,
       p.totaldeathcount, v.vaccinations, {_pct("v.vaccinations", "p.population")} AS percent_vaccinated
FROM peaks p LEFT JOIN vacc v ON p.location = v.location
"""

_DAYS = f"""
(SELECT continent, location, CAST(date AS DATE) AS day, max(new_cases) AS cases, max({_int("new_deaths")}) AS deaths,
        max(population) AS population FROM covid_deaths GROUP BY ALL)
"""

EPIDEMIC_SEVEN_DAY_TREND_SQL = f"""
WITH d AS (SELECT location, day, max(cases) AS cases, max(deaths) AS deaths, max(population) AS population
           FROM {_DAYS} WHERE continent IS NOT NULL GROUP BY ALL),
     p AS (SELECT location, max(population) AS population FROM d GROUP BY location),
     s AS (SELECT a.location, a.day, sum(b.cases) FILTER (WHERE b.day > a.day - 7) AS cases_7d,
                  sum(b.deaths) FILTER (WHERE b.day > a.day - 7) AS deaths_7d,
                  sum(b.cases) FILTER (WHERE b.day <= a.day - 7) AS before
           FROM d a JOIN d b ON a.location = b.location AND b.day BETWEEN a.day - 13 AND a.day GROUP BY ALL)
SELECT location, day AS date, cases_7d, deaths_7d, cases_7d / nullif(population, 0) * 100000 AS cases_7d_per_100k,
       CASE WHEN before > 0 THEN (cases_7d - before) / before * 100 END AS cases_change_percent
FROM s JOIN p USING (location)
"""

CONTINENT_TOTALS_CHECK_SQL = f"""
WITH c AS (SELECT continent, CAST(date_trunc('month', day) AS DATE) AS month, sum(cases) AS cases, sum(deaths) AS deaths
           FROM {_DAYS} WHERE continent IS NOT NULL GROUP BY ALL),
     a AS (SELECT location AS continent, CAST(date_trunc('month', day) AS DATE) AS month, sum(cases) AS cases, sum(deaths) AS deaths
           FROM {_DAYS} WHERE continent IS NULL AND location IN (SELECT continent FROM covid_deaths WHERE continent IS NOT NULL)
           GROUP BY ALL)
SELECT continent, month, c.cases AS country_cases, a.cases AS aggregate_cases, c.cases - a.cases AS cases_gap,
       c.deaths AS country_deaths, a.deaths AS aggregate_deaths, c.deaths - a.deaths AS deaths_gap
FROM c FULL JOIN a USING (continent, month)
"""

DEATHS_AND_VACCINATION_LEVEL_SQL = r"""
WITH days AS (
  SELECT rtrim(location, ' ') AS location, CAST(date AS DATE) AS date, max(population) AS population,
         max(CASE WHEN trim(new_deaths) = '' THEN 0 ELSE try_cast(nullif(regexp_extract(trim(new_deaths), '^[+-]?[0-9]+$'), '') AS BIGINT) END) AS new_deaths
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY 1, 2),
reports AS (
  SELECT rtrim(location, ' ') AS location, CAST(date AS DATE) AS date,
         max(CASE WHEN trim(people_fully_vaccinated) = '' THEN 0
             ELSE try_cast(nullif(regexp_extract(trim(people_fully_vaccinated), '^[+-]?[0-9]+$'), '') AS BIGINT) END) AS people
  FROM covid_vaccinations GROUP BY 1, 2)
SELECT d.location, d.date, d.new_deaths, r.date AS report_date, r.people AS people_fully_vaccinated,
       CAST(d.date - r.date AS INTEGER) AS report_age_days,
       CAST(r.people AS DOUBLE) / nullif((SELECT max(population) FROM days p WHERE p.location = d.location), 0) * 100 AS percent_fully_vaccinated
FROM days d ASOF LEFT JOIN (SELECT * FROM reports WHERE people IS NOT NULL) r ON d.location = r.location AND d.date >= r.date
"""
