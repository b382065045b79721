"""Operators against brute-force results on small hand-made tables."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import numbering
from quarry.operators.joins import enrich, fill_from_group
from quarry.operators.links import fold_links
from quarry.operators.pages import chunk_to_records
from quarry.operators.relational import (
    keep_first_per_key, union_distinct, value_counts, with_global_avg,
)
from quarry.operators.stats import category_codes, correlation_matrix, profile_columns


def test_value_counts_null_group_counts_zero(spark):
    df = spark.createDataFrame([("Y",), ("Y",), (None,)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("Y", 2), (None, 0)]


def test_correlation_matrix(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0)], "x double, y double, z double")
    r = {(a, b): v for a, b, v in correlation_matrix(df).collect()}
    assert r[("x", "y")] == pytest.approx(0.5) and r[("y", "x")] == pytest.approx(0.5)
    assert r[("x", "z")] is None and r[("z", "z")] is None
    assert r[("x", "x")] == 1.0 and len(r) == 9


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1.0, 2.0), (2.0, 4.0), (3.0, None), (None, 1.0), (4.0, 8.5)]
    df = spark.createDataFrame(rows, "x double, y double")
    r = {(a, b): v for a, b, v in correlation_matrix(df).collect()}
    import numpy as np
    xs, ys = np.array([1.0, 2.0, 4.0]), np.array([2.0, 4.0, 8.5])
    assert r[("x", "y")] == pytest.approx(float(np.corrcoef(xs, ys)[0, 1]))


def test_category_codes_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("É",), ("Z",), ("a",), (None,)], "c string")
    codes = {r["value"]: r["code"] for r in category_codes(df, ["c"]).collect()}
    assert codes == {"Z": 0, "a": 1, "b": 2, "É": 3}


def test_fill_from_group(spark):
    df = spark.createDataFrame([(1, "P", None), (2, "P", "B"), (3, "P", "A"), (4, None, None), (5, "Q", None)],
                               "id int, parcel string, addr string")
    got = {r["id"]: r["addr"] for r in fill_from_group(df, "parcel", "addr").collect()}
    assert got == {1: "A", 2: "B", 3: "A", 4: None, 5: None}


def test_keep_first_per_key_null_keys_group(spark):
    df = spark.createDataFrame([(3, None, 1.0), (1, None, 1.0), (2, "x", 1.0), (5, "x", 2.0)],
                               "id int, k string, v double")
    got = sorted(r["id"] for r in keep_first_per_key(df, ["k", "v"], "id").collect())
    assert got == [1, 2, 5]


def test_union_distinct_counts_repeats_once(spark):
    a = spark.createDataFrame([(1, None), (1, None)], "x int, y string")
    b = spark.createDataFrame([(1, None), (2, "b")], "x int, y string")
    assert union_distinct(a, b).count() == 2


def test_picked_columns_of_distinct_rows_compare_whole_rows(spark):
    schema = "x int, y int, s string, t string, v double"
    a = spark.createDataFrame([(1, None, "ab", "c", 0.0), (1, None, "ab", "c", -0.0), (None, 1, "ab", "c", 0.0), (1, None, "a", "bc", 0.0)], schema)
    b = spark.createDataFrame([(1, None, "ab", "c", 0.0), (None, None, "", None, math.nan), (None, None, None, "", math.nan), (None, None, "", None, math.nan),
                               (None, None, None, None, None), (None, None, None, None, None)], schema)
    for columns in (["x"], ["x", F.length("s").alias("n")], ["v"]):
        got = union_distinct(a, b, columns=columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, union_distinct(a, b).select(*columns).collect()))
        assert got.count() == 6
    assert union_distinct(a.limit(0), columns=["x"]).count() == 0
    with pytest.raises(ValueError, match="nested"):
        union_distinct(a.select("x", F.array("y").alias("ys")), columns=["x"])


def test_global_average_is_an_aggregate(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 4.0)], "id int, v double")
    out = with_global_avg(df, "v", "avg")
    assert {r["avg"] for r in out.collect()} == {3.0}
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString()


def test_enrich_keeps_unmatched_and_multiplies_repeats(spark):
    fact = spark.createDataFrame([(1, "A", "BB"), (2, "U", "SC")], "id int, seg string, meal string")
    seg = spark.createDataFrame([("A", 0.1), ("A", 0.2)], "seg string, d double")
    meal = spark.createDataFrame([("BB", 5.0)], "meal string, c double")
    out = enrich(fact, [(seg, "seg"), (meal, "meal")])
    assert out.columns == ["id", "seg", "meal", "d", "c"]
    assert sorted((r.id, r.d, r.c) for r in out.collect()) == [(1, 0.1, 5.0), (1, 0.2, 5.0), (2, None, None)]


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b"), (2.0, "c")], "x double, s string")
    got = {r.column_name: (r.data_type, r.missing_fraction) for r in profile_columns(df).collect()}
    assert got == {"x": ("double", 0.5), "s": ("string", 0.25)}


def _brute_numbers(df, keys, order):
    w = Window.partitionBy(*keys).orderBy(*order)
    return {r["id"]: r["n"] for r in df.withColumn("n", F.row_number().over(w)).collect()}


def test_number_within_groups_hot_key_spans_partitions(spark):
    random.seed(7)
    rows = [(i, "hot" if i % 3 else random.choice(["a", "b", None]), random.choice([1, None]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, k string, j int")
    got = numbering.number_within_groups(df, ["k", "j"], ["id"], name="n", partitions=16)
    assert {r["id"]: r["n"] for r in got.collect()} == _brute_numbers(df, ["k", "j"], ["id"])


def test_with_row_index_is_contiguous(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "a int, b int")
    got = numbering.with_row_index(df, ["a", "b"], partitions=5).collect()
    ordered = sorted(got, key=lambda r: (r["a"], r["b"]))
    assert [r["index"] for r in ordered] == list(range(500))


def test_numbering_matches_a_window(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(200)], "id int, k int")
    small = numbering.number_within_groups(df, ["k"], ["id"], name="n")
    assert {r["id"]: r["n"] for r in small.collect()} == _brute_numbers(df, ["k"], ["id"])


@pytest.mark.parametrize("links,kept", [
    (["/1a/", "/1b/", "/2a/", "/1b/"], ["/1a/", "/2a/", "/1b/"]),
    (["/1a/", "/2a/", "/1a/", "/2b/"], ["/1a/", "/2a/"]),
    (["/x/", "/1a/", "/x/"], ["/1a/", "/x/"]),
])
def test_fold_links(links, kept):
    assert [links[i] for i in fold_links(links)] == kept


def test_chunk_to_records_pads_last_chunk(spark):
    df = spark.createDataFrame([(1, [str(i) for i in range(7)]), (2, [])], "p int, items array<string>")
    rows = chunk_to_records(df, "items", ["a", "b", "c", "d", "e"]).orderBy("p", "chunk").collect()
    assert [tuple(r) for r in rows] == [(1, 0, "0", "1", "2", "3", "4"), (1, 1, "5", "6", None, None, None)]


def test_zip_by_position_pads(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    b = spark.createDataFrame([("p",), ("q",)], "y string")
    rows = [tuple(r) for r in numbering.zip_by_position([a, b], [["x"], ["y"]]).collect()]
    assert sorted(rows) == [(0, 1, "p"), (1, 2, "q"), (2, 3, None)]


def test_catalog_tables_round_trip(spark, tmp_path):
    from pyspark.sql import types as T
    from quarry.sources.catalog import create_table, create_temp_table, insert_select, insert_values
    schema = T.StructType([T.StructField("EmployeeID", T.IntegerType()), T.StructField("Jobtitle", T.StringType()),
                           T.StructField("Salary", T.IntegerType())])
    create_temp_table(spark, "staff_t", schema)
    insert_values(spark, "staff_t", [("001", "Analyst", "10000"), ("002", "Specialist", "20000")])
    create_table(spark, "staff_p", "EmployeeID int, Jobtitle varchar(100), Salary int", str(tmp_path / "p"))
    insert_values(spark, "staff_p", [("003", "Analyst", "50000")])
    out = insert_select(spark, "staff_t", spark.table("staff_p"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "Analyst", 10000), (2, "Specialist", 20000),
                                                      (3, "Analyst", 50000)]


def test_temporary_tables_refuse_long_text(spark):
    from pyspark.sql import types as T
    from quarry.sources.catalog import create_temp_table, insert_values
    create_temp_table(spark, "short_t", T.StructType([T.StructField("title", T.VarcharType(5))]))
    assert [r.title for r in insert_values(spark, "short_t", [("12345",), (None,), ("123    ",)]).collect()] == ["12345", None, "123  "]
    with pytest.raises(Exception, match="exceeds varchar"):
        insert_values(spark, "short_t", [("123456",)]).collect()


def test_strong_pairs(spark):
    from quarry.operators.stats import strong_pairs
    pairs = spark.createDataFrame([("a", "a", 1.0), ("a", "b", 0.6), ("b", "a", 0.6), ("b", "b", 1.0)], "col_a string, col_b string, r double")
    assert [(r.col_a, r.col_b) for r in strong_pairs(pairs).collect()] == [("a", "b"), ("b", "a")]


def test_incomplete_rows_and_union(spark):
    from quarry.operators.relational import drop_incomplete, union_all
    df = spark.createDataFrame([("New Sweden", 0.5), ("Swedenvale", 1.0), ("sweden", float("nan")), (None, 0.7)],
                               "loc string, r double")
    assert [r.loc for r in drop_incomplete(df).collect()] == ["New Sweden", "Swedenvale"]
    both = union_all(df.select("loc"), df.select("r"))
    assert both.count() == 8 and both.columns == ["loc", "r"]


def test_date_stamp(spark):
    from quarry.functions import date_stamp
    import datetime as dt
    stamp = spark.createDataFrame([(dt.date(2023, 3, 6),)], "d date").select(date_stamp("d")).first()[0]
    assert stamp == "03.06.2023"


def test_numbering_keeps_large_keys_null_and_nan_apart(spark):
    rows = [(i, k, x) for i, (k, x) in enumerate([(2**53, 1.0), (2**53 + 1, 1.0), (None, 1.0), (2**53, float("nan")), (2**53, None)] * 40)]
    df = spark.createDataFrame(rows, "id int, k long, x double")
    got = numbering.number_within_groups(df, ["k", "x"], ["id"], name="n", partitions=7)
    assert {r.id: r.n for r in got.collect()} == _brute_numbers(df, ["k", "x"], ["id"])
    assert got.select("id", "k").exceptAll(df.select("id", "k")).isEmpty()


def test_correlation_of_a_line_with_an_outlier_in_a_missing_pair(spark):
    df = spark.createDataFrame([(1e9, None, 5.0)] + [(float(i), 2.0 * i, 5.0) for i in range(100)], "x double, y double, c double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df).collect()}
    assert got["x", "y"] == pytest.approx(1.0) and got["y", "x"] == got["x", "y"] and got["x", "x"] == 1.0
    assert got["x", "c"] is None and got["c", "c"] is None and len(got) == 9
