"""Film people and listing identities against dense and all-pairs versions; all records are made up for the test."""

import datetime as dt
import random

import numpy as np

from quarry.operators.stats import checkpointed
from quarry.plans import film_people, identities
from quarry.plans.film_people import film_ties, standings
from quarry.plans.identities import same_properties
from quarry.plans.listings import TEXT_FIELDS

DAY = dt.date(2023, 3, 1)
RAW = "run_date date, shard int, row_no long, " + ", ".join(f"{c} string" for c in TEXT_FIELDS)


def test_standings_equal_the_dense_solution(spark):
    rng = random.Random(1)
    films = [(f"film {i}", *[rng.choice([f"p{int(rng.expovariate(0.08))}", None]) for _ in range(3)]) for i in range(120)]
    films += [("alone", "q1", "q1", None), ("alone", "q1", "q1", None), ("remake", "q1", None, "q1"), ("pair", "r1", "r2", None), ("none", None, None, None)]
    table = spark.createDataFrame(films, "name string, director string, writer string, star string")
    got = {r.person: (r.films, r.standing) for r in standings(*film_ties(table)).collect()}
    casts = [set(f[1:]) - {None} for f in set(films)]
    names = sorted(set().union(*casts))
    ties = np.array([[sum(a != b and {a, b} <= c for c in casts) for b in names] for a in names], float)
    totals, n = ties.sum(0), len(names)
    matrix = np.where(totals > 0, ties / np.maximum(totals, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    assert got.keys() == set(names)
    assert max(abs(got[p][1] / s - 1) for p, s in zip(names, solved)) < 1e-4
    assert all(got[p][0] == sum(p in c for c in casts) for p in names) and abs(sum(s for _, s in got.values()) - 1) < 1e-6


def test_no_films_and_no_ties(spark):
    schema = "name string, director string, writer string, star string"
    assert standings(*film_ties(spark.createDataFrame([], schema))).count() == 0
    alone = standings(*film_ties(spark.createDataFrame([("a", "x", None, None), ("b", "y", None, None)], schema))).collect()
    assert [round(r.standing, 9) for r in alone] == [0.5, 0.5]


def test_no_step_gathers_people_or_ties_to_broadcast_them(spark, monkeypatch, capsys, tmp_path):
    monkeypatch.setattr(film_people, "checkpointed", lambda df: df.explain() or checkpointed(df))
    table = spark.createDataFrame([("a", "x", "y", None), ("b", "y", "z", None)], "name string, director string, writer string, star string")
    table.write.parquet(f"{tmp_path}/movies")  # Spark knows the size of files
    people, ties = map(checkpointed, film_ties(spark.read.parquet(f"{tmp_path}/movies")))
    standings(people, ties).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_same_property_equals_all_pairs(spark):
    rng = random.Random(2)
    homes = [[rng.choice([None, "", "0", f"v{rng.randrange(4)}"]) for _ in TEXT_FIELDS] for _ in range(60)]
    rows = []
    for i in range(260):
        home = list(rng.choice(homes))
        if rng.random() < 0.4:
            home[rng.randrange(7)] = rng.choice(["new", None, f"x{i}"])
        rows.append((DAY + dt.timedelta(i % 3), 1 + i % 2, i, *[v if v is None or rng.random() < 0.7 else f" {v}\n" for v in home]))
    rows.append(rows[5])
    table = spark.createDataFrame(rows, RAW)
    texts = {r[:3]: tuple(v if v is None else v.strip() for v in r[3:]) for r in rows}
    first = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if first[b] < first[a] and sum(x == y for x, y in zip(texts[a], texts[b])) >= 6:
                    first[a], changed = first[b], True
    got = same_properties(table).collect()
    assert len(got) == len(rows) and {tuple(r[:3]): tuple(r[3:]) for r in got} == first
    assert 1 < len(set(first.values())) < len(first)


def test_records_that_share_a_number_or_have_none_stay_one_property(spark):
    later = DAY + dt.timedelta(1)
    rows = [(DAY, 1, 1, *"abcdefg"), (later, 1, None, *"abcdefx"), (later, 1, None, *"hijklmn"), (later, 2, None, *[None] * 7),
            (later, 2, 5, *[None] * 6, ""), (later, 2, 6, *[""] * 7), (later, 2, 6, *[""] * 7)]
    got = same_properties(spark.createDataFrame(rows, RAW)).collect()
    first = {(DAY, 1, 1): (DAY, 1, 1), (later, 1, None): (DAY, 1, 1), (later, 2, None): (later, 2, None), (later, 2, 5): (later, 2, None),
             (later, 2, 6): (later, 2, 6)}
    assert len(got) == len(rows) and all(tuple(r[3:]) == first[tuple(r[:3])] for r in got)
    assert same_properties(spark.createDataFrame([], RAW)).count() == 0


def test_records_meet_at_short_keys(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(identities, "checkpointed", lambda df: kept.append(checkpointed(df)) or kept[-1])
    same_properties(spark.createDataFrame([(DAY, 1, 1, *"abcdefg"), (DAY, 1, 2, *"abcdefx")], RAW))
    assert [len(k) for r in kept[0].collect() for k in [r.texts, *r["keys"]]] == [16] * 16
