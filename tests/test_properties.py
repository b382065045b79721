"""Property tests on generated inputs: results agree with brute force and do
not depend on how the input is partitioned."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import numbering
from quarry.operators.joins import fill_from_group
from quarry.operators.stats import correlation_matrix

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

sales = st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3", None]),
                           st.one_of(st.none(), st.sampled_from(["A", "B", "C ", "a"]))),
                 min_size=0, max_size=25)


@SETTINGS
@given(rows=sales)
def test_fill_keeps_rows_and_values(spark, rows):
    data = [(i, p, a) for i, (p, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, parcel string, addr string")
    got = {r.id: r.addr for r in fill_from_group(df, "parcel", "addr").collect()}
    assert len(got) == len(data)
    for i, p, a in data:
        donors = sorted(x for _, q, x in data if q == p and p is not None and x is not None)
        assert got[i] == (a if a is not None else (donors[0] if donors else None))


@SETTINGS
@given(values=st.lists(st.tuples(st.floats(-1e6, 1e6), st.floats(-1e6, 1e6), st.one_of(st.none(), st.floats(-10, 10))),
                       min_size=0, max_size=20))
def test_correlation_matches_numpy_and_is_symmetric(spark, values):
    df = spark.createDataFrame(values, "x double, y double, z double")
    r = {(a, b): v for a, b, v in correlation_matrix(df).collect()}
    for a, b in r:
        assert r[(a, b)] == r[(b, a)] or (r[(a, b)] is not None and math.isclose(r[(a, b)], r[(b, a)]))
    for a, b in [("x", "y"), ("x", "z")]:
        ia, ib = "xyz".index(a), "xyz".index(b)
        pairs = [(v[ia], v[ib]) for v in values if v[ia] is not None and v[ib] is not None]
        xs, ys = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        if len(pairs) < 2 or np.ptp(xs) == 0 or np.ptp(ys) == 0:
            assert r[(a, b)] is None
            continue
        expected = float(np.corrcoef(xs, ys)[0, 1])
        if abs(expected) < 1 - 1e-9 and np.std(xs) > 1e-6 * (abs(xs).max() + 1) and np.std(ys) > 1e-6 * (abs(ys).max() + 1):
            assert math.isclose(r[(a, b)], expected, rel_tol=1e-6, abs_tol=1e-9)


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.sampled_from(["hot", "hot", "hot", "a", "b"])), min_size=1, max_size=60),
       parts=st.integers(1, 7))
def test_numbering_does_not_depend_on_partitions(spark, keys, parts):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, k string")
    got = {r.id: r.n for r in numbering.number_within_groups(df, ["k"], ["id"], name="n", partitions=parts).collect()}
    seen = {}
    for i, k in enumerate(keys):
        seen[k] = seen.get(k, 0) + 1
        assert got[i] == seen[k]
