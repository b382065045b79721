"""Nearest listings on the globe against a search through all of them."""

import math
import random
from statistics import median

from pyspark.sql import functions as F

from quarry.plans.comparables import located_prices, with_comparables

SCHEMA = "url string, property_type string, latitude double, longitude double, price_per_m2 double"


def all_others(rows, count=5):
    def angle(a, b):
        lat = math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return lat + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2])) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    out = {}
    for a in rows:
        near = sorted((round(angle(a, b), 15), b[0], b[4]) for b in rows if b[0] != a[0] and b[1] == a[1])[:count]
        out[a[0]] = ([u for _, u, _ in near], median(p for *_, p in near) if near else None)
    return out


def test_nearest_listings_equal_a_full_search(spark):
    rng = random.Random(5)
    middles = [(-23.5, -46.6, 0.01), (-17.7, 179.99, 0.05), (89.9, 0.0, 5.0), (0.0, 0.0, 60.0)]  # a town, the date line, a pole, anywhere
    rows = []
    for i in range(700):
        lat, lon, spread = middles[min(3, int(rng.expovariate(0.9)))]
        lat = max(-89.9, min(89.99, lat + rng.uniform(-1, 1) * spread))
        rows.append((f"u{i}", rng.choice(["House", "House", "Flat"]), round(lat, 6), round((lon + rng.uniform(-1, 1) * spread + 180) % 360 - 180, 6), i + 1.0))
    rows += [(f"same{i:02}", "House", -23.5, -46.6, i + 0.5) for i in range(40)]  # a crowded position
    rows += [(f"few{i}", "Farm", 10.0 * i, 170.0 - i, 1.0 + i) for i in range(4)] + [("only", "Castle", 1.0, 1.0, 9.0)]
    got = {r.url: (r.comparables, r.comparable_price_per_m2) for r in with_comparables(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = all_others(rows)
    assert got.keys() == want.keys()
    assert {u: (got[u], want[u]) for u in want if got[u] != want[u]} == {}
    assert got["only"] == ([], None)


def test_points_in_cubes_are_not_gathered_to_broadcast_them(spark, capsys, tmp_path):
    points = spark.createDataFrame([(f"u{i}", "House", i / 7, i / 9, 1.0) for i in range(30)], SCHEMA)
    points.write.parquet(f"{tmp_path}/points")  # Spark knows the size of files
    with_comparables(spark.read.parquet(f"{tmp_path}/points")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_latest_record_with_position_and_price_counts(spark):
    schema = "page_id long, run_date date, url string, property_type string, area string, coordinates array<string>, price string"
    day = F.to_date(F.lit("2023-03-01"))
    rows = [(1, "a", "100", ["-23.550520", "-46.633308"], "450,000"), (2, "a", "1 000", ["-23.550520", "-46.633308"], "500,000"),
            (3, "b", "100", ["-23.550520"], "1"), (4, "c", "0", ["-23.550520", "-46.633308"], "1"), (5, "d", "9", None, "1"),
            (6, "e", "10", [",23.550520", "-46.633308"], "1"), (7, "f", "4", ["-23.550520", "-46.633308"], "On request")]
    table = spark.createDataFrame([(i, None, u, "House", area, at, price) for i, u, area, at, price in rows], schema).withColumn("run_date", day)
    assert [(r.url, r.price_per_m2) for r in located_prices(table).collect()] == [("a", 500.0)]
