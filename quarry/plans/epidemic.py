"""Epidemic time-series reports over daily case, death and vaccination tables.

``covid_deaths`` and ``covid_vaccinations`` hold one row per location and
report day.  Counts of deaths, patients and vaccinations arrive as text and
are read with ``parse_integer``.  Rows whose ``continent`` is NULL are
pre-aggregated locations (World, continents, income groups); country
reports leave them out.

Every job below reads whole tables; location filters are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import as_date, ends_with_ci, is_malformed_integer, parse_integer, parse_number, percent, sql_in
from quarry.functions.numbers import parse_whole_number
from quarry.operators.joins import as_of_join
from quarry.operators.relational import group_peak_rate
from quarry.session import table_path
from quarry.sources.catalog import create_table, insert_select
from quarry.sources.tables import scan_table

# Pre-aggregated locations that are not continents.
NON_CONTINENT_GROUPS = ("World", "Upper middle income", "High Income", "Lower middle income",
                        "European Union", "Low income", "International")

COUNT_TEXT_COLUMNS = ("total_deaths", "new_deaths", "icu_patients", "hosp_patients")

BY_LOCATION_DATE = ("location", "date")


def _deaths(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, base, "covid_deaths")


def _vaccinations(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, base, "covid_vaccinations")


# ---- listings -------------------------------------------------------------

def covid_deaths_listing(spark: SparkSession, base: str) -> DataFrame:
    """The deaths table as reported, every row, ordered by location and date."""
    return _deaths(spark, base).orderBy(*BY_LOCATION_DATE)


def covid_vaccinations_listing(spark: SparkSession, base: str) -> DataFrame:
    """The vaccinations table as reported, every row, ordered by location and date."""
    return _vaccinations(spark, base).orderBy(*BY_LOCATION_DATE)


def epidemic_timeline(deaths: DataFrame) -> DataFrame:
    return (deaths.select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
            .orderBy(*BY_LOCATION_DATE))


def covid_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Daily cases, deaths and population of every location, as reported."""
    return epidemic_timeline(_deaths(spark, base))


# ---- daily rates ----------------------------------------------------------

def fatality_rate(deaths: DataFrame, suffix: str = "sweden") -> DataFrame:
    return (deaths.where(ends_with_ci("location", suffix))
            .select("location", "date", "total_cases", "total_deaths",
                    percent(parse_number("total_deaths"), "total_cases").alias("death_percentage"))
            .orderBy(*BY_LOCATION_DATE))


def fatality_rate_by_location(spark: SparkSession, base: str, suffix: str = "sweden") -> DataFrame:
    """Daily deaths as a percentage of cases for locations ending with ``suffix``."""
    return fatality_rate(_deaths(spark, base), suffix)


def infection_rate(deaths: DataFrame, suffix: str = "sweden") -> DataFrame:
    return (deaths.where(ends_with_ci("location", suffix))
            .select("location", "date", "total_cases", "population",
                    percent("total_cases", "population").alias("cases_percentage"))
            .orderBy(*BY_LOCATION_DATE))


def infection_rate_by_location(spark: SparkSession, base: str, suffix: str = "sweden") -> DataFrame:
    """Daily cases as a percentage of population for locations ending with ``suffix``."""
    return infection_rate(_deaths(spark, base), suffix)


# ---- peaks ----------------------------------------------------------------

def peak_infection_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Highest case count and infected share per (location, population), all rows."""
    return (group_peak_rate(_deaths(spark, base), ["location", "population"], "total_cases", "population",
                            "highestinfectioncount", "percent_population_infected")
            .orderBy(F.col("percent_population_infected").desc_nulls_last()))


def peak_infection_for_location(spark: SparkSession, base: str, suffix: str = "sweden") -> DataFrame:
    """Highest case count and infected share for locations ending with ``suffix``."""
    deaths = _deaths(spark, base).where(ends_with_ci("location", suffix))
    return (group_peak_rate(deaths, ["location", "population"], "total_cases", "population",
                            "highest_infection_count", "percent_population_infected")
            .orderBy(F.col("highest_infection_count").asc_nulls_first()))


def peak_infection_by_location_date(spark: SparkSession, base: str) -> DataFrame:
    """Case count and infected share per location, population and day; revisions collapse."""
    return (group_peak_rate(_deaths(spark, base), ["location", "population", "date"], "total_cases",
                            "population", "highest_infection_count", "percent_population_infected")
            .select("location", "population", "date", "highest_infection_count", "percent_population_infected")
            .orderBy(F.col("highest_infection_count").asc_nulls_first()))


def peak_deaths(deaths: DataFrame, level: str) -> DataFrame:
    """Largest cumulative death count per country, pre-aggregated location or continent.

    ``level`` is ``"country"``, ``"aggregate"`` or ``"continent"``; the
    continent figure is its worst country's peak, not a sum.
    """
    if level == "aggregate":
        rows, key = deaths.where(F.col("continent").isNull()), "location"
    else:
        rows = deaths.where(F.col("continent").isNotNull())
        key = "continent" if level == "continent" else "location"
    return (rows.groupBy(key).agg(F.max(parse_integer("total_deaths", "int")).alias("totaldeathcount"))
            .orderBy(F.col("totaldeathcount").desc_nulls_last()))


def peak_deaths_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Highest cumulative death count per country location."""
    return peak_deaths(_deaths(spark, base), "country")


def peak_deaths_by_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Highest cumulative death count per pre-aggregated location."""
    return peak_deaths(_deaths(spark, base), "aggregate")


def peak_deaths_by_continent(spark: SparkSession, base: str) -> DataFrame:
    """Per continent, the peak death count of its worst country."""
    return peak_deaths(_deaths(spark, base), "continent")


# ---- totals ---------------------------------------------------------------

def world_summary(deaths: DataFrame) -> DataFrame:
    totals = (deaths.where(F.col("continent").isNotNull())
              .agg(F.sum("new_cases").alias("total_cases"),
                   F.sum(parse_integer("new_deaths")).alias("total_deaths")))
    return totals.select("total_cases", "total_deaths",
                         percent("total_deaths", "total_cases").alias("death_percentage"))


def world_death_summary(spark: SparkSession, base: str) -> DataFrame:
    """Worldwide new cases, new deaths and their ratio over country rows: one row."""
    return world_summary(_deaths(spark, base))


def continent_deaths(deaths: DataFrame, excluded=NON_CONTINENT_GROUPS) -> DataFrame:
    return (deaths.where(F.col("continent").isNull() & ~sql_in("location", excluded))
            .groupBy("location").agg(F.sum(parse_integer("new_deaths")).alias("total_death_count"))
            .orderBy(F.col("total_death_count").desc_nulls_last()))


def continent_death_totals(spark: SparkSession, base: str) -> DataFrame:
    """New deaths summed per pre-aggregated location, leaving out non-continent groups."""
    return continent_deaths(_deaths(spark, base))


# ---- vaccination progress -------------------------------------------------

def _daily_running_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per (location, date) of the paired rows: the running vaccination total.

    The pairs are ``deaths x vaccinations`` on exact (location, date), so a
    day's total is (deaths rows of the day) x (sum of the day's vaccinations).
    Summing per day first keeps the running window on one row per location
    and day instead of on every pair, and no pair is ever built for it.
    """
    d_day = deaths.groupBy("location", "date").agg(F.count(F.lit(1)).alias("d_rows"))
    v_day = (vaccinations.groupBy("location", "date")
             .agg(F.sum(parse_integer("new_vaccinations")).alias("v_sum")))
    w = (Window.partitionBy("location").orderBy("date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (d_day.join(v_day, ["location", "date"])
            .withColumn("running", F.sum(F.col("d_rows") * F.col("v_sum")).over(w))
            .select("location", "date", "running"))


def vaccination_pairs(deaths: DataFrame, vaccinations: DataFrame, suffix: str | None = None) -> DataFrame:
    """Paired deaths and vaccination rows with the per-location running total.

    Columns: continent, location, date, population, new_vaccinations (text)
    and ``running``.  Only deaths rows with a continent take part; with
    ``suffix`` only locations ending with it (case ignored).
    """
    d = deaths.where(F.col("continent").isNotNull())
    if suffix is not None:
        d = d.where(ends_with_ci("location", suffix))
    d = d.select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    daily = _daily_running_vaccinations(d, v)
    return d.join(v, ["location", "date"]).join(daily, ["location", "date"]).select(
        "continent", "location", "date", "population", "new_vaccinations", "running")


def vaccination_progress_frame(deaths: DataFrame, vaccinations: DataFrame, suffix: str = "brazil") -> DataFrame:
    pairs = vaccination_pairs(deaths, vaccinations, suffix)
    return pairs.select("continent", "location", "date", "population", "new_vaccinations",
                        F.col("running").alias("RollingPeopleVaccinated"),
                        percent("running", "population").alias("percent_vaccinated"))


def vaccination_progress(spark: SparkSession, base: str, suffix: str = "brazil") -> DataFrame:
    """Running vaccinations and vaccinated share per day for countries ending with ``suffix``."""
    return vaccination_progress_frame(_deaths(spark, base), _vaccinations(spark, base), suffix)


VACCINATION_VIEW = "percent_population_vaccinated"


def vaccination_progress_view(spark: SparkSession, base: str, view: str = VACCINATION_VIEW) -> DataFrame:
    """Running vaccinations per day for every country, published as a named view."""
    pairs = vaccination_pairs(_deaths(spark, base), _vaccinations(spark, base))
    pairs.select("continent", "location", "date", "population", "new_vaccinations",
                 F.col("running").alias("rolling_people_vaccinated")).createOrReplaceTempView(view)
    return spark.table(view)


STAGING_SCHEMA = ("continent varchar(255), location varchar(255), date timestamp_ntz, "
                  "population decimal(18,0), new_vaccinations decimal(18,0), "
                  "RollingPeopleVaccinated decimal(18,0)")


def vaccination_progress_table(spark: SparkSession, base: str, suffix: str = "brazil",
                               table: str = "percent_population_vaccinated_staging") -> DataFrame:
    """Store the vaccination progress rows in a typed staging table, then read it back.

    The table is dropped and recreated with declared types on every run and
    loaded with an overwrite insert, so a rerun never appends.
    """
    pairs = vaccination_pairs(_deaths(spark, base), _vaccinations(spark, base), suffix)
    rows = pairs.select("continent", "location", "date",
                        F.round("population", 0).cast("decimal(18,0)"),
                        parse_whole_number("new_vaccinations"),
                        F.col("running").cast("decimal(18,0)"))
    create_table(spark, table, STAGING_SCHEMA, table_path(spark, table, base))
    insert_select(spark, table, rows, overwrite=True)
    staged = spark.table(table)
    return staged.withColumn("percent_vaccinated",
                             percent("RollingPeopleVaccinated", "population"))


# ---- typed load -----------------------------------------------------------

def typed_deaths(deaths: DataFrame) -> DataFrame:
    """The deaths table with its count texts read as 64-bit integers."""
    return deaths.withColumns({c: parse_integer(c) for c in COUNT_TEXT_COLUMNS})


def malformed_deaths(deaths: DataFrame) -> DataFrame:
    """Rows holding count text that is present but not an integer, raw text kept."""
    bad = None
    for c in COUNT_TEXT_COLUMNS:
        cond = is_malformed_integer(c)
        bad = cond if bad is None else bad | cond
    return deaths.where(bad)


def covid_deaths_typed(spark: SparkSession, base: str) -> DataFrame:
    """Write the deaths table with integer counts, and a quarantine of malformed rows.

    Both tables go under the session's output folder; the typed table is
    read back and returned.
    """
    deaths = _deaths(spark, base)
    typed_path = table_path(spark, "covid_deaths_typed", base)
    typed_deaths(deaths).write.mode("overwrite").parquet(typed_path)
    malformed_deaths(deaths).write.mode("overwrite").parquet(
        table_path(spark, "covid_deaths_quarantine", base))
    return spark.read.parquet(typed_path)


# ---- one row per country --------------------------------------------------

def country_summary(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    countries = deaths.where(F.col("continent").isNotNull())
    peaks = countries.groupBy("location").agg(
        F.max("continent").alias("continent"),
        F.max("population").alias("population"),
        F.max("total_cases").alias("highest_infection_count"),
        (F.max(F.try_divide(F.col("total_cases"), F.col("population"))) * F.lit(100.0))
        .alias("percent_population_infected"),
        F.max(parse_integer("total_deaths", "int")).alias("totaldeathcount"))
    daily = _daily_running_vaccinations(
        countries.select("location", "date"), vaccinations.select("location", "date", "new_vaccinations"))
    vacc = daily.groupBy("location").agg(F.max("running").alias("vaccinations"))
    return (peaks.join(vacc, "location", "left")
            .select("continent", "location", "population", "highest_infection_count",
                    "percent_population_infected", "totaldeathcount", "vaccinations",
                    percent("vaccinations", "population").alias("percent_vaccinated")))


def country_epidemic_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per country: peak cases, infected share, peak deaths and vaccinations so far."""
    return country_summary(_deaths(spark, base), _vaccinations(spark, base))


# ---- weekly trend and consistency -------------------------------------------

def daily_counts(deaths: DataFrame, *keys) -> DataFrame:
    """Largest new cases and new deaths per ``keys`` and day, so repeated and revised rows count once."""
    return (deaths.groupBy(*keys, as_date("date").alias("day"))
            .agg(F.max("new_cases").alias("new_cases"), F.max(parse_integer("new_deaths")).alias("new_deaths"),
                 F.max("population").alias("population")))


def seven_day_trend(deaths: DataFrame) -> DataFrame:
    """Sums over the seven days that end on each reported day, per country.

    The windows see one row per country and day.  Days without a report add
    nothing, and a gap does not stretch the seven days.
    """
    location = Window.partitionBy("location")
    by_day = location.orderBy(F.unix_date("day"))
    cases = F.sum("new_cases").over(by_day.rangeBetween(-6, 0))
    before = F.sum("new_cases").over(by_day.rangeBetween(-13, -7))
    summed = daily_counts(deaths.where(F.col("continent").isNotNull()), "location").select(
        "location", F.col("day").alias("date"), cases.alias("cases_7d"), before.alias("before"),
        F.sum("new_deaths").over(by_day.rangeBetween(-6, 0)).alias("deaths_7d"),
        F.max("population").over(location).alias("population"))
    return summed.select(
        "location", "date", "cases_7d", "deaths_7d",
        (percent("cases_7d", "population") * 1000).alias("cases_7d_per_100k"),
        F.when(F.col("before") > 0, percent(F.col("cases_7d") - F.col("before"), "before")).alias("cases_change_percent"))


def epidemic_seven_day_trend(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day cases, deaths and incidence per country and day, with the change against the week before."""
    return seven_day_trend(_deaths(spark, base))


def deaths_at_vaccination_level(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Daily deaths of each country beside its latest report of fully vaccinated people.

    Reports come irregularly, so a day takes the latest one up to then,
    however old.  Both tables shrink to one row per location and day first.
    """
    name, day = F.rtrim("location").alias("location"), as_date("date").alias("date")
    countries = (deaths.where(F.col("continent").isNotNull()).groupBy(name, day)
                 .agg(F.max(parse_integer("new_deaths")).alias("new_deaths"), F.max("population").alias("population"))
                 .withColumn("population", F.max("population").over(Window.partitionBy("location"))))
    reports = (vaccinations.groupBy(name, day).agg(F.max(parse_integer("people_fully_vaccinated")).alias("people"))
               .where(F.col("people").isNotNull()))
    return as_of_join(countries, reports, "location", "date", "report").select(
        "location", "date", "new_deaths", F.col("report.date").alias("report_date"),
        F.col("report.people").alias("people_fully_vaccinated"),
        F.datediff("date", "report.date").alias("report_age_days"),
        percent("report.people", "population").alias("percent_fully_vaccinated"))


def deaths_and_vaccination_level(spark: SparkSession, base: str) -> DataFrame:
    """Each country's daily deaths beside the share of people fully vaccinated by then."""
    return deaths_at_vaccination_level(_deaths(spark, base), _vaccinations(spark, base))


def continent_gaps(deaths: DataFrame) -> DataFrame:
    """Monthly sums of each continent's countries beside those of its own pre-aggregated rows."""
    continents = deaths.where(F.col("continent").isNotNull()).select("continent").distinct()
    whole = F.col("continent").isNull()
    days = daily_counts(deaths, F.coalesce("continent", "location").alias("area"), whole.alias("whole"), "location")
    total = lambda column, of_whole: F.sum(F.when(F.col("whole") == of_whole, F.col(column)))
    months = (days.groupBy(F.col("area").alias("continent"), F.trunc("day", "month").alias("month"))
              .agg(total("new_cases", False).alias("country_cases"), total("new_cases", True).alias("aggregate_cases"),
                   total("new_deaths", False).alias("country_deaths"), total("new_deaths", True).alias("aggregate_deaths")))
    gap = lambda what: (F.col(f"country_{what}") - F.col(f"aggregate_{what}")).alias(f"{what}_gap")
    return months.join(continents, "continent", "left_semi").select(
        "continent", "month", "country_cases", "aggregate_cases", gap("cases"),
        "country_deaths", "aggregate_deaths", gap("deaths"))


def continent_totals_check(spark: SparkSession, base: str) -> DataFrame:
    """Continent rows against the sum of their countries, month by month; a gap of 0 means they agree."""
    return continent_gaps(_deaths(spark, base))
