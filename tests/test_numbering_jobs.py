"""Jobs that number rows, on the stored tables and on odd ones, compared with the reference SQL."""

import pytest

from quarry.plans import housing, housing_sql, listings, listings_sql, movies, movies_sql
from tests.helpers import compare, data_dir

JOBS = [
    (housing.housing_duplicate_marks, housing_sql.HOUSING_DUPLICATE_MARKS_SQL),
    (movies.movie_category_codes, movies_sql.MOVIE_CATEGORY_CODES_SQL),
    (listings.publish_listings_table, listings_sql.PUBLISH_LISTINGS_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_numbering_jobs_match_sql(spark, scale, job, sql):
    base = data_dir(scale)
    compare(job(spark, base), base, sql)
