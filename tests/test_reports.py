"""Each job against its reference SQL, on the regular and the odd tables."""

import importlib

import pytest

from tests.helpers import compare, data_dir

MODULES = ["quarry.plans.epidemic", "quarry.plans.hotels", "quarry.plans.housing", "quarry.plans.movies",
           "quarry.plans.staff", "quarry.plans.listings", "quarry.streaming.listings",
           "quarry.streaming.vaccinations", "quarry.streaming.hotels"]


def cases():
    out = []
    for name in MODULES:
        plan = importlib.import_module(name)
        sql_module = importlib.import_module(name + "_sql")
        for const in sorted(dir(sql_module)):
            if const.endswith("_SQL") and not const.startswith("_") and hasattr(plan, const[:-4].lower()):
                out.append((name, const[:-4].lower(), const))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,const", cases())
def test_job_matches_sql(spark, scale, module, job, const):
    plan = importlib.import_module(module)
    sql = getattr(importlib.import_module(module + "_sql"), const)
    base = data_dir(scale)
    compare(getattr(plan, job)(spark, base), base, sql)
