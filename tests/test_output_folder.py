"""Jobs that publish tables find shared storage on a cluster whose warehouse is Spark's default folder."""

import datetime as dt

import pytest

from quarry.llm.web_archive import archived_pages
from quarry.plans import epidemic, housing, listings, price_quantiles, staff
from quarry.session import OUTPUT_CONF, output_root, table_path
from quarry.streaming import backfill
from tests.helpers import data_dir
from tests.test_pages import pages

# Tables that jobs publish.
PUBLISHED = [
    "housing_sales_clean",
    "listings_clean",
    "covid_deaths_typed",
    "daily_listing_csv",
    "listing_snapshot",
    "housing_sales_dedup",
    "housing_sales_upsert",
    "listing_backfill",
    "listing_fetch_rejects",
    "real_estate_listings",
    "sale_price_summaries",
    "current_listings",
    "staff_roster",
    "staff_permanent",
    "percent_population_vaccinated_staging",
]


@pytest.fixture(params=["spark://cluster:7077", "local-cluster[3,4,10240]"])
def cluster(request, spark, monkeypatch, tmp_path):
    """The session as it looks on a cluster where only the checkpoint directory is named.

    Spark's default warehouse lies below a file there, so it can't be written.
    """
    (tmp_path / "file").touch()
    named = {"spark.sql.warehouse.dir": f"file:{tmp_path}/file/spark-warehouse", OUTPUT_CONF: None, "spark.checkpoint.dir": str(tmp_path)}
    get = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: named[key] if key in named else get(conf, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", request.param)
    return named


def test_archives_go_beside_the_checkpoints(spark, cluster, tmp_path):
    assert archived_pages(spark, data_dir("sf0.001")).count() > 0
    assert any((tmp_path / "quarry" / "web_archives").iterdir())


@pytest.mark.parametrize("table", PUBLISHED)
def test_tables_go_beside_the_checkpoints(spark, cluster, tmp_path, table):
    assert table_path(spark, table, "/raw").startswith(f"{tmp_path}/quarry/{table}-")


def test_no_shared_folder_is_refused(spark, cluster, monkeypatch):
    cluster["spark.checkpoint.dir"] = None
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="one machine"):
        output_root(spark)


@pytest.mark.parametrize("master", ["local", "local[*]", "local[4,2]"])
def test_one_machine_keeps_its_default_warehouse(spark, cluster, tmp_path, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    assert output_root(spark) == f"file:{tmp_path}/file/spark-warehouse/quarry"


# Jobs run whole on such a cluster, with a table that each publishes.
JOBS = [
    (housing.clean_housing_sales, "housing_sales_clean"),
    (listings.clean_listings, "listings_clean"),
    (epidemic.covid_deaths_typed, "covid_deaths_typed"),
    (listings.daily_listing_csv, "daily_listing_csv"),
    (listings.harvest_listings, "listing_snapshot"),
    (housing.housing_sales_deduplicated, "housing_sales_dedup"),
    (housing.housing_sales_upsert, "housing_sales_upsert"),
    (backfill.late_shard_backfill, "listing_backfill"),
    (listings.listing_fetch_rejects, "listing_fetch_rejects"),
    (listings.publish_listings_table, "real_estate_listings"),
    (price_quantiles.sale_price_quantiles, "sale_price_summaries"),
    (listings.published_listings_sync, "current_listings"),
    (staff.staff_roster_corrections, "staff_roster"),
    (staff.staff_tables_load, "staff_permanent"),
    (epidemic.vaccination_progress_table, "percent_population_vaccinated_staging"),
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Small raw tables; all their rows are made up for the test."""
    folder, day = str(tmp_path_factory.mktemp("raw")), dt.datetime(2023, 3, 1)
    sale = {"UniqueID": 1, "ParcelID": "P1", "PropertyAddress": "1 OAK ST, JOETON", "SaleDate": day, "SalePrice": 1000.0, "LegalReference": "L1",
            "SoldAsVacant": "N", "OwnerAddress": "1 OAK ST, JOETON, TN"}
    landed = {"run_date": day.date(), "property_type": "House", "bedroom": "2", "bathroom": "1", "area": "60", "address": "Rua B, 12, Natal",
              "coordinates": "['-5.8', '-35.2']", "price": "1,000"}
    shards = [landed | {"shard": 1, "landed_at": day, "row_no": 0}, landed | {"shard": 2, "landed_at": day + dt.timedelta(9), "row_no": 0, "area": "70"}]
    place = {"iso_code": "BRA", "continent": "South America", "location": "Brazil", "date": day}
    employee = {"EmployeeID": "7", "Jobtitle": "Clerk", "Salary": "100"}
    for name, rows in {"housing_sales": [sale], "raw_listings": shards, "covid_deaths": [place | {"population": 100.0}],
                       "covid_vaccinations": [place | {"new_vaccinations": "5"}],
                       "staff_rows": [employee | {"target": "temp"}, employee | {"target": "permanent"}]}.items():
        schema = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    pages(spark).write.parquet(f"{folder}/listing_pages.parquet")
    return folder


@pytest.mark.parametrize("cluster", ["local-cluster[3,4,10240]"], indirect=True)
@pytest.mark.parametrize("job, table", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_publish_where_the_start_folder_cannot_be_written(spark, cluster, tmp_path, raw, job, table):
    assert job(spark, raw).collect()
    assert list((tmp_path / "quarry").glob(f"{table}*"))
