"""Column expressions on small hand-made rows, odd values included."""

import pytest
from pyspark.sql import functions as F

from quarry import functions as Q


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [("001", 1), ("", 0), ("12.0", None), (" 42 ", 42),
                                           ("-7", -7), ("+3", 3), (None, None), ("1e3", None), ("12\n", None),
                                           ("9" * 30, None)])
def test_parse_integer(spark, text, expected):
    assert one(spark, text, Q.parse_integer) == expected


def test_parse_integer_orders_numerically(spark):
    df = spark.createDataFrame([("9",), ("10",)], "v string")
    assert df.agg(F.max(Q.parse_integer("v"))).first()[0] == 10


def test_percent(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(Q.percent("a", "b")).collect()] == [25.0, None, None]


@pytest.mark.parametrize("text,street,city", [("1 ELM ST, DOVER", "1 ELM ST", " DOVER"),
                                              ("1 ELM ST", "1 ELM ST", None),
                                              ("A, B, C", "A", " B, C"), (None, None, None)])
def test_split_first(spark, text, street, city):
    df = spark.createDataFrame([(text,)], "v string")
    head, tail = Q.split_first("v")
    assert tuple(df.select(head, tail).first()) == (street, city)


@pytest.mark.parametrize("text,parts", [
    ("2 ST. JOHN RD, DOVER, TN", (" JOHN RD", " DOVER", " TN")),
    ("DOVER, TN", (None, "DOVER", " TN")),
    ("a,b,c,d,e", (None, None, None)),
    ("A,,C", ("A", None, "C")),
    (None, (None, None, None)),
])
def test_part_from_right(spark, text, parts):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(*[Q.part_from_right("v", n) for n in (3, 2, 1)]).first()
    assert tuple(got) == parts


def test_strip_whitespace(spark):
    assert one(spark, "\n 85.00\n", Q.strip_whitespace) == "85.00"
    assert one(spark, " x\t", Q.strip_whitespace) == "x"


@pytest.mark.parametrize("text,year", [("June 3, 1990 (Spain)", "1990"), ("1991 (Japan)", "1991"),
                                       ("May 1992 (Italy)", "May ")])
def test_release_year(spark, text, year):
    assert one(spark, text, Q.release_year) == year


def test_canonical_label(spark):
    assert one(spark, "House,NewResidentialDevelopment,Flat", Q.canonical_label) == \
        "New Residentia Development,Flat"
    assert one(spark, "NewResidentialDevelopments", Q.canonical_label) == "NewResidentialDevelopments"


@pytest.mark.parametrize("text,expected", [
    ("Rua das Flores, 120, Centro, Curitiba", "Centro, Curitiba"),
    ("Avenida Ângelo Simões, Campinas", "Campinas"),
    ("Roda Velha, Bahia", "Bahia"),
    ("Centro, Curitiba 80010", "Centro, Curitiba 80010"),
])
def test_strip_street_prefix(spark, text, expected):
    assert one(spark, text, Q.strip_street_prefix) == expected


def test_remove_placeholders(spark):
    text = "ENDEREÇO NÃO INFORMADO, Centro, Natal, Address available on request"
    assert one(spark, text, Q.remove_placeholders) == "Centro, Natal"


@pytest.mark.parametrize("text,expected", [("1,250,000", "1.250.000,00"), ("0", "0,00")])
def test_format_price(spark, text, expected):
    assert one(spark, text, Q.format_price_br) == expected


@pytest.mark.parametrize("text,loose,fixed", [("1,234.56", "1.234", "1.234"), ("85", "85", "85"),
                                              ("120", "", "120"), ("1,200", "1.", "1.200")])
def test_format_area(spark, text, loose, fixed):
    assert one(spark, text, Q.format_area_br) == loose
    assert one(spark, text, lambda c: Q.format_area_br(c, fixed=True)) == fixed


def test_strip_currency(spark):
    assert one(spark, "\n  From BRL R$450,000 \n", Q.strip_currency) == "450,000"
    assert one(spark, "BRL R$1,579,000", Q.strip_currency) == "1,579,000"


def test_extract_coordinates(spark):
    assert one(spark, "c=-23.550520,-46.633308", Q.extract_coordinates) == ["-23.550520", "-46.633308"]
    assert one(spark, "c=-3.731862,-38.526670", Q.extract_coordinates) == ["-38.526670"]
    assert one(spark, None, Q.extract_coordinates) is None


@pytest.mark.parametrize("text,expected", [("1.200 m²", "1200"), ("3 quartos", "3"), ("1 suíte", "1"),
                                           ("2 banheiros", "2"), ("0 garagens", "0")])
def test_strip_units(spark, text, expected):
    assert one(spark, text, Q.strip_units) == expected


def test_sql_in_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("High income",), ("Europe",), (None,), ("World  ",)], "v string")
    kept = df.where(~Q.sql_in("v", ["High Income", "World"])).collect()
    assert [r[0] for r in kept] == ["Europe"]


def test_recode(spark):
    df = spark.createDataFrame([("Y",), ("n ",), ("Yes",), (None,), ("maybe",)], "v string")
    got = [r[0] for r in df.select(Q.recode("v", {"Y": "Yes", "N": "No"})).collect()]
    assert got == ["Yes", "No", "Yes", None, "maybe"]


def test_plan_has_no_python(spark):
    df = spark.createDataFrame([("Rua A, 1, Natal",)], "v string")
    out = df.select(Q.strip_street_prefix(Q.remove_placeholders("v")), Q.format_area_br("v"),
                    Q.canonical_label("v"), Q.parse_integer("v"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("text,value", [("1.5", 1.5), ("", 0.0), (" -2e3 ", -2000.0), (".5", 0.5), ("12d", None), ("nan", None), ("Infinity", None),
                                        ("1.0\n", None), (None, None)])
def test_parse_number(spark, text, value):
    assert one(spark, text, Q.parse_number) == value


@pytest.mark.parametrize("text,bad", [("12", False), ("", False), (None, False), ("12.0", True), ("12\n", True), ("9" * 30, True)])
def test_is_malformed_integer(spark, text, bad):
    assert one(spark, text, Q.is_malformed_integer) is bad
