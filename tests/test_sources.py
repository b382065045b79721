"""Round trips through the file sources and sinks, with awkward text values."""

import datetime as dt
import os

import pytest

from quarry.sources.files import read_csv, read_snapshot, write_csv, write_rejects, write_snapshot

# Made-up listing text with the padding, separators and quotes landed files hold.
ROWS = [
    ("\n  House  \n", "1,250,000", "Rua A, 12, Natal", "['-5.812345', '-35.211111']"),
    ('Apt "Sol"', " 85 ", "ENDEREÇO NÃO INFORMADO, Centro", "['-5.8']"),
    ("NA", "", "x", None),
]
SCHEMA = "property_type string, price string, address string, coordinates string"


def test_csv_round_trip_keeps_padding_and_separators(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, text_only=True)
    assert back.columns == df.columns
    got = [tuple(r) for r in back.collect()]
    # empty cells and whole-cell missing markers read back as NULL
    assert len(got) == 3 and set(got) == {ROWS[0], ROWS[1], (None, None, "x", None)}


def test_snapshot_rerun_replaces_only_its_dates(spark, tmp_path):
    path = str(tmp_path / "snap")
    d1, d2 = dt.date(2023, 3, 1), dt.date(2023, 3, 2)
    first = spark.createDataFrame([(d1, 1, "a"), (d2, 1, "b"), (d2, 2, "c")], "run_date date, shard int, v string")
    write_snapshot(first, path, ["run_date", "shard"])
    write_snapshot(spark.createDataFrame([(d2, 1, "b2")], "run_date date, shard int, v string"), path,
                   ["run_date", "shard"])
    got = sorted((r.run_date, r.shard, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(d1, 1, "a"), (d2, 1, "b2"), (d2, 2, "c")]
    with pytest.raises(ValueError):
        read_snapshot(spark, path, "2023-03-01")
    assert read_snapshot(spark, path, "2023-03-02").count() == 2


def test_rejects_written_only_when_present(spark, tmp_path):
    empty = spark.createDataFrame([], "url string")
    assert write_rejects(empty, str(tmp_path / "none")) is False
    assert not os.path.exists(tmp_path / "none")
    some = spark.createDataFrame([("https://site.test/a/",)], "url string")
    assert write_rejects(some, str(tmp_path / "some")) is True
    back = read_csv(spark, str(tmp_path / "some"), text_only=True)
    assert back.columns == ["sites not open"] and back.first()[0] == "https://site.test/a/"
