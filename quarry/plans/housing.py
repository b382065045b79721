"""Housing sale cleaning and value reports.

Cleaning converts the sale date, fills a missing property address from
another sale of the same parcel, splits property and owner addresses,
recodes the sold-as-vacant flag and drops the superseded columns.  Repeated
recordings of one sale share parcel, address, price, date and legal
reference; they are marked, and optionally removed, by the smallest id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import as_date, part_from_right, percent, recode, split_first, sql_equals
from quarry.operators.joins import fill_from_group, semi_join
from quarry.operators.numbering import number_within_groups
from quarry.operators.relational import keep_first_per_key, value_counts, with_global_avg
from quarry.operators.stats import checkpointed
from quarry.session import table_path
from quarry.sources.tables import scan_table

# Columns that identify one sale, whatever id it was recorded under.
SALE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]
# Columns the cleaned table no longer needs once their parts are split out.
DROPPED = ["OwnerAddress", "TaxDistrict", "PropertyAddress", "SaleDate"]
VACANCY_CODES = {"Y": "Yes", "N": "No"}

CLEAN_COLUMNS = ["UniqueID", "ParcelID", "LandUse", "SalePrice", "LegalReference", "SoldAsVacant",
                 "OwnerName", "Acreage", "LandValue", "BuildingValue", "TotalValue", "YearBuilt",
                 "Bedrooms", "FullBath", "HalfBath", "SaleDateConverted", "PropertySplitAddress",
                 "PropertySplitCity", "OwnerSplitAddress", "CitySplitAddress", "StateSplitAddress"]


def _sales(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, base, "housing_sales")


def fill_property_address(sales: DataFrame) -> DataFrame:
    """A NULL PropertyAddress takes the smallest address of the parcel's other sales."""
    return fill_from_group(sales, "ParcelID", "PropertyAddress")


def split_addresses(df: DataFrame) -> DataFrame:
    """Add property street and city, and owner street, city and state (untrimmed)."""
    street, city = split_first("PropertyAddress", ",")
    return df.withColumns({
        "PropertySplitAddress": street,
        "PropertySplitCity": city,
        "OwnerSplitAddress": part_from_right("OwnerAddress", 3),
        "CitySplitAddress": part_from_right("OwnerAddress", 2),
        "StateSplitAddress": part_from_right("OwnerAddress", 1),
    })


def finish_clean(filled: DataFrame) -> DataFrame:
    """Every cleaning step after the address fill, in the table's column order."""
    out = (filled.withColumn("SaleDateConverted", as_date("SaleDate"))
           .transform(split_addresses)
           .withColumn("SoldAsVacant", recode("SoldAsVacant", VACANCY_CODES))
           .drop(*DROPPED))
    return out.select(*CLEAN_COLUMNS)


def clean_sales(sales: DataFrame, dedupe: bool = False) -> DataFrame:
    """Cleaned sales; with ``dedupe`` only the smallest id of each repeated sale stays.

    Repeats are found after the address fill and before the split, on the
    filled address.
    """
    filled = fill_property_address(sales)
    if dedupe:
        filled = keep_first_per_key(filled, SALE_KEY, "UniqueID")
    return finish_clean(filled)


def _write_back(spark: SparkSession, df: DataFrame, name: str, base: str) -> DataFrame:
    path = table_path(spark, name, base)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_housing_sales(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the cleaned sales table: every sale kept."""
    return _write_back(spark, clean_sales(_sales(spark, base)), "housing_sales_clean", base)


def housing_sales_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the cleaned sales with repeated recordings of a sale removed."""
    return _write_back(spark, clean_sales(_sales(spark, base), dedupe=True), "housing_sales_dedup", base)


def housing_duplicate_marks(spark: SparkSession, base: str) -> DataFrame:
    """Number each sale within its group of identical recordings by id (1 = original)."""
    filled = fill_property_address(_sales(spark, base)).select("UniqueID", *SALE_KEY)
    marked = number_within_groups(filled, SALE_KEY, ["UniqueID"], name="row_num", start=1)
    return marked.select("UniqueID", F.col("row_num").cast("int"))


def property_address_fill(spark: SparkSession, base: str) -> DataFrame:
    """Property addresses with the missing ones filled from the same parcel's sales."""
    return fill_property_address(_sales(spark, base)).select("UniqueID", "ParcelID", "PropertyAddress")


def property_address_parts(spark: SparkSession, base: str) -> DataFrame:
    """Street and city of each filled property address, split at the first comma."""
    filled = fill_property_address(_sales(spark, base).select("UniqueID", "ParcelID", "PropertyAddress"))
    street, city = split_first("PropertyAddress", ",")
    return filled.select("UniqueID", street.alias("PropertySplitAddress"), city.alias("PropertySplitCity"))


def owner_address_parts(spark: SparkSession, base: str) -> DataFrame:
    """Owner street, city and state, counted from the right of the dotted address."""
    return _sales(spark, base).select(
        "UniqueID",
        part_from_right("OwnerAddress", 3).alias("OwnerSplitAddress"),
        part_from_right("OwnerAddress", 2).alias("CitySplitAddress"),
        part_from_right("OwnerAddress", 1).alias("StateSplitAddress"))


def sold_as_vacant_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count of each stored spelling of the sold-as-vacant flag (the NULL group counts 0)."""
    return value_counts(_sales(spark, base), "SoldAsVacant", "n")


def housing_value_vs_average(spark: SparkSession, base: str) -> DataFrame:
    """Each sale's total value beside the whole table's average total value."""
    sales = _sales(spark, base).select("UniqueID", "TotalValue")
    return with_global_avg(sales, "TotalValue", "ValueAVG")


def single_family_values(spark: SparkSession, base: str, land_use: str = "SINGLE FAMILY") -> DataFrame:
    """Total values of sales whose id belongs to a sale of the given land use."""
    sales = _sales(spark, base)
    ids = sales.where(sql_equals("LandUse", land_use)).select("UniqueID")
    return semi_join(sales.select("UniqueID", "TotalValue"), ids, "UniqueID")


def housing_group_average(spark: SparkSession, base: str) -> DataFrame:
    """Average total value per (id, value) group: the grouped form of the average report."""
    return (_sales(spark, base).groupBy("UniqueID", "TotalValue")
            .agg(F.avg("TotalValue").alias("ValueAVG")))


def sales_by_city_year(clean: DataFrame) -> DataFrame:
    city = F.trim(F.col("PropertySplitCity"))
    return (clean.groupBy(city.alias("city"), F.year("SaleDateConverted").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("sales"), F.avg("SalePrice").alias("avg_sale_price"),
                 F.sum("SalePrice").alias("total_sale_price")))


def housing_sales_by_city_year(spark: SparkSession, base: str) -> DataFrame:
    """Sales count, average and total price per property city and sale year after cleaning."""
    return sales_by_city_year(clean_sales(_sales(spark, base)))


# ---- incremental merge ----------------------------------------------------

def with_clean_columns(raw: DataFrame) -> DataFrame:
    """Raw sale columns plus every cleaned column, for the merge target.

    The raw PropertyAddress stays (a later sale may fill it differently);
    the split columns come from the filled address.  Recoding the vacancy
    flag is idempotent, so a stored row can be cleaned again.
    """
    filled = (fill_from_group(raw.withColumn("__filled", F.col("PropertyAddress")), "ParcelID", "__filled"))
    street, city = split_first("__filled", ",")
    return (filled.withColumns({
        "SaleDateConverted": as_date("SaleDate"),
        "PropertySplitAddress": street,
        "PropertySplitCity": city,
        "OwnerSplitAddress": part_from_right("OwnerAddress", 3),
        "CitySplitAddress": part_from_right("OwnerAddress", 2),
        "StateSplitAddress": part_from_right("OwnerAddress", 1),
        "SoldAsVacant": recode("SoldAsVacant", VACANCY_CODES),
    }).drop("__filled"))


def changed_sales(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of the target table that merging a batch of raw sales adds or changes.

    ``target`` holds raw and cleaned columns (``with_clean_columns``).  New
    ids are inserted and known ids replaced.  Because a new sale can fill the
    address of an earlier sale of its parcel, every row of a parcel the
    batch touches (before or after the change) is cleaned again; those that
    come out as they were are left out, so a repeated batch changes nothing.
    """
    raw_cols = batch.columns
    batch = batch.dropDuplicates(["UniqueID"])
    ids = batch.select("UniqueID")
    parcels = (batch.select("ParcelID")
               .unionByName(target.join(ids, "UniqueID", "left_semi").select("ParcelID"))
               .distinct().withColumnRenamed("ParcelID", "__parcel"))
    # Read several times below, so the touched parcels are picked out of the target once.
    before = checkpointed(target.join(parcels, F.col("ParcelID").eqNullSafe(F.col("__parcel")), "left_semi"))
    raw = before.select(*raw_cols).join(ids, "UniqueID", "left_anti").unionByName(batch)
    return with_clean_columns(raw).select(*target.columns).subtract(before)


def merge_sales_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target table after merging a batch of raw sales by UniqueID."""
    changed = checkpointed(changed_sales(target, batch))
    return target.join(changed.select("UniqueID"), "UniqueID", "left_anti").select(*target.columns).unionByName(changed)


def latest_versions(versions: DataFrame) -> DataFrame:
    """The row of each UniqueID from the last ``merge`` that wrote it."""
    last = versions.groupBy("UniqueID").agg(F.max("merge").alias("merge"))
    return versions.join(last, ["UniqueID", "merge"], "left_semi").drop("merge")


def sale_year_batches(sales: DataFrame) -> list[DataFrame]:
    """The sales split by year of SaleDate, oldest first (ranges reach the Parquet reader)."""
    years = sorted(r[0] for r in sales.select(F.year("SaleDate")).distinct().collect() if r[0] is not None)
    return [sales.where((F.col("SaleDate") >= F.make_timestamp_ntz(F.lit(y), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
                        & (F.col("SaleDate") < F.make_timestamp_ntz(F.lit(y + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))))
            for y in years]


def housing_sales_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge yearly batches of sales into the cleaned table, then merge the last again.

    Each merge appends the rows that it adds or changes under its own
    number, and readers take the latest row of each id.  The result equals a
    full clean of all sales.
    """
    sales = _sales(spark, base)
    schema = with_clean_columns(sales).schema
    folder = f"{table_path(spark, 'housing_sales_upsert', base)}/{uuid.uuid4()}"
    target = spark.createDataFrame([], schema)
    batches = sale_year_batches(sales)
    for number, batch in enumerate([*batches, *batches[-1:]]):
        changed_sales(target, batch).write.parquet(f"{folder}/merge={number}")
        target = latest_versions(spark.read.parquet(folder)).select(*schema.names)
    return target.select(*CLEAN_COLUMNS)


def parcel_fill_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per parcel: sales, sales missing an address, distinct addresses, and the fill value.

    The linear form of checking every pair of a parcel's sales: one
    aggregate, combined on each task before the shuffle, so a parcel with
    very many sales costs no more than its row count.
    """
    return (_sales(spark, base).groupBy("ParcelID").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("PropertyAddress").isNull()).alias("missing_address"),
        F.countDistinct("PropertyAddress").alias("distinct_addresses"),
        F.min("PropertyAddress").alias("fill_address")))


# ---- resales --------------------------------------------------------------

def resales(clean: DataFrame) -> DataFrame:
    """Each cleaned sale of a parcel beside the one before it, by date and then id.

    Sales are numbered within their parcel and joined on parcel and number,
    so the sales of one busy parcel spread over many tasks.  Sales without a
    parcel have no earlier one.
    """
    sales = (clean.where(F.col("ParcelID").isNotNull())
             .select("UniqueID", "ParcelID", F.col("SaleDateConverted").alias("sale_date"), "SalePrice"))
    numbered = number_within_groups(sales, ["ParcelID"], ["sale_date", "UniqueID"], name="nth")
    earlier = numbered.select("ParcelID", (F.col("nth") + 1).alias("nth"), F.col("UniqueID").alias("previous_UniqueID"),
                              F.col("sale_date").alias("previous_date"), F.col("SalePrice").alias("previous_SalePrice"))
    return numbered.join(earlier, ["ParcelID", "nth"]).drop("nth")


def housing_resales(spark: SparkSession, base: str) -> DataFrame:
    """Each resale of a parcel with its previous sale, the days between and the price change."""
    pairs = resales(clean_sales(_sales(spark, base), dedupe=True))
    return pairs.select(
        "UniqueID", "previous_UniqueID", "ParcelID", F.datediff("sale_date", "previous_date").alias("days_between"),
        "previous_SalePrice", "SalePrice",
        percent(F.col("SalePrice") - F.col("previous_SalePrice"), "previous_SalePrice").alias("price_change_percent"))
