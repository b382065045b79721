"""Physical plan checks: no Python in SQL-style jobs, no single-task windows,
filters and projections pushed into the Parquet reader."""

import re

import pytest

from quarry.plans import epidemic, hotels, housing, movies
from tests.helpers import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SQL_STYLE = [
    (epidemic, "vaccination_progress"), (epidemic, "country_epidemic_summary"),
    (epidemic, "peak_infection_by_location"), (hotels, "hotel_revenue"), (hotels, "enriched_bookings"),
    (housing, "property_address_fill"), (housing, "housing_value_vs_average"),
    (housing, "housing_sales_by_city_year"), (movies, "prepare_movies"),
]


@pytest.mark.parametrize("module,job", SQL_STYLE, ids=[j for _, j in SQL_STYLE])
def test_no_python_and_no_unpartitioned_window(spark, module, job):
    plan = plan_of(getattr(module, job)(spark, data_dir("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"window without partition keys in {job}"


def test_whole_table_average_has_no_window(spark):
    assert "Window" not in plan_of(housing.housing_value_vs_average(spark, data_dir("sf0.01")))


def test_status_date_filter_reaches_the_reader(spark):
    plan = plan_of(hotels.bookings_on_status_date(spark, data_dir("sf0.01")))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)", plan)
    assert len(pushed) == 3 and all("arrival_date_year" in p for p in pushed)


def test_projection_reaches_the_reader(spark):
    plan = plan_of(epidemic.world_death_summary(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["continent", "new_cases", "new_deaths"]
