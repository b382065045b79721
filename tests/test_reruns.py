"""Jobs that publish tables give the same table when run again."""

import pytest

from quarry.plans import epidemic, housing, listings, staff
from tests.helpers import data_dir

JOBS = [epidemic.vaccination_progress_table, staff.staff_tables_load, listings.publish_listings_table,
        listings.clean_listings, housing.clean_housing_sales, epidemic.covid_deaths_typed]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_rerun_replaces(spark, job):
    base = data_dir("sf0.001")
    first = sorted(map(str, job(spark, base).collect()))
    second = sorted(map(str, job(spark, base).collect()))
    assert first == second and len(first) > 0
