"""Property listing harvest and clean-up.

Stored search pages list result cards that link to listing pages; project
pages nest further listing links.  The harvest turns a day's search pages
into links, suppresses repeats and near-duplicate variants, looks each link
up among the stored pages, extracts one seven-field record per listing and
lands the records as a dated snapshot in shards.  The clean-up merges the
shards of each day, removes repeated rows and normalises the text.

Every page is parsed once, where it is stored, and only narrow extracted
rows are shuffled or joined: page HTML never moves between tasks.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions import (
    canonical_label, extract_coordinates, format_area_br, format_price_br, remove_placeholders,
    strip_currency, strip_street_prefix, strip_units, strip_whitespace,
)
from quarry.operators.joins import broadcast_if_small
from quarry.operators.links import suppress_link_variants as fold_links_by_group
from quarry.operators.numbering import with_row_index, zip_by_position
from quarry.operators.pages import (
    PROJECT_ITEM, chunk_to_records, extract_fields, extract_links, extract_maps, extract_repeated,
    extract_spec_items, listing_pages, search_pages, site_of,
)
from quarry.operators.relational import distinct_in_order
from quarry.operators.stats import checkpointed
from quarry.session import table_path
from quarry.sources.files import read_csv, write_csv_snapshot, write_rejects, write_snapshot
from quarry.sources.jdbc import publish_table, published_table
from quarry.sources.tables import scan_table

log = logging.getLogger(__name__)

# Text fields of a landed listing record, in file order.
RECORD_FIELDS = ["property_type", "bedroom", "bathroom", "area", "address", "coordinates", "price"]
# Values written for a field the page does not show.  The sharded harvest
# writes '0' for the four numeric fields; text fields get an 'NA - ...' note.
MISSING_VALUES = {
    "property_type": "NA - property type",
    "bedroom": "0",
    "bathroom": "0",
    "area": "0",
    "address": "NA - property adress",
    "price": "0",
}
# The same notes as written by a single, unsharded harvest.
MISSING_VALUES_SINGLE = {
    "property_type": "NA - property type",
    "bedroom": "NA - bedroom",
    "bathroom": "NA - bathroom",
    "area": "NA - house size",
    "address": "NA - property adress",
    "price": "NA - price",
    "coordinates": "NA - latitude/longitude",
}
SEARCH_PAGES_PER_SHARD = 100
PROJECT_MARK = "href"
SPEC_NAMES = ["m2", "quarto", "suite", "banheiro", "garagem"]
EXPECTED_SHARDS = (1, 2)


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, base, "listing_pages")


def _opened(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


# ---- links ----------------------------------------------------------------

def result_links(pages: DataFrame) -> DataFrame:
    """Anchors of each search page's result list, with page number and site."""
    search = search_pages(pages).withColumn("site", site_of("url"))
    return extract_links(search, keep=["page_id", "run_date", "page_no", "site"])


def search_result_links(spark: SparkSession, base: str) -> DataFrame:
    """Listing links in the result list of every stored search page, in page order."""
    return result_links(_pages(spark, base)).select("page_id", "run_date", "page_no", "pos", "href")


def distinct_links_in_order(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct link of a run date with the page number and position of its first sight."""
    links = result_links(_pages(spark, base))
    first = distinct_in_order(links, ["run_date"], "href", ["page_no", "pos", "page_id"])
    return first.select("run_date", "href", "page_no", "pos")


def with_shard(links: DataFrame, pages_per_shard: int = SEARCH_PAGES_PER_SHARD) -> DataFrame:
    """Shard of a link: which block of ``pages_per_shard`` search pages it came from."""
    return links.withColumn("shard", F.expr(f"(page_no - 1) div {pages_per_shard}").cast("int"))


def suppressed_links(links: DataFrame, order: list[str]) -> DataFrame:
    """The suppression fold per (run_date, shard) in ``order``, carrying the site."""
    return fold_links_by_group(with_shard(links), ["run_date", "shard"], order, carry=["site"])


def suppress_link_variants(spark: SparkSession, base: str) -> DataFrame:
    """Per run date and shard, the links kept by the ordered suppression fold."""
    kept = suppressed_links(result_links(_pages(spark, base)), ["page_no", "pos", "page_id"])
    return kept.select("run_date", "shard", "seq", "href")


def project_page_links(pages: DataFrame) -> DataFrame:
    """Links in the first listing item of each candidate project page, per (run_date, url).

    Of several stored copies of one url the lowest page id is used.
    """
    candidates = _opened(pages).where(F.col("url").contains(PROJECT_MARK))
    chosen = candidates.groupBy("run_date", "url").agg(F.min("page_id").alias("page_id"))
    picked = candidates.join(chosen.select("page_id"), "page_id", "left_semi")
    inner = extract_links(picked, PROJECT_ITEM, keep=["page_id", "run_date", "url"])
    return inner.select("run_date", "url", F.col("pos").alias("sub_pos"), "href")


def expand_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace each project link by the links of its project page, one level deep.

    A link whose href contains the project mark is a project link; others
    pass through with ``sub_pos`` 0.  An unresolved project link gives no rows.
    """
    is_project = F.col("href").contains(PROJECT_MARK)
    plain = links.where(~is_project).withColumn("sub_pos", F.lit(0))
    projects = (links.where(is_project)
                .withColumn("url", F.concat("site", "href"))
                .drop("href")
                .join(project_page_links(pages), ["run_date", "url"])
                .drop("url"))
    return plain.unionByName(projects)


def expand_project_links(spark: SparkSession, base: str) -> DataFrame:
    """Search result links with each project link replaced by its page's listing links."""
    pages = _pages(spark, base)
    expanded = expand_links(result_links(pages), pages)
    return expanded.select("run_date", "page_no", "pos", "sub_pos", "href")


# ---- records --------------------------------------------------------------

def listing_fields(pages: DataFrame) -> DataFrame:
    """Raw field texts and coordinates of every opened listing page."""
    raw = extract_fields(listing_pages(pages).select("page_id", "run_date", "url", "fetched_at", "html"))
    return raw.withColumn("coordinates", extract_coordinates("map_markup")).drop("map_markup")


def with_missing_values(records: DataFrame, missing: dict = MISSING_VALUES) -> DataFrame:
    """Clean field texts and fill what a page does not show."""
    cleaned = records.withColumns({
        "property_type": F.replace(F.col("property_type"), F.lit(" "), F.lit("")),
        "price": strip_currency("price"),
    })
    return cleaned.fillna({k: v for k, v in missing.items() if k != "coordinates"})


def listing_records(spark: SparkSession, base: str) -> DataFrame:
    """One seven-field record per stored listing page."""
    records = with_missing_values(listing_fields(_pages(spark, base)))
    return records.select("page_id", "run_date", "url", *RECORD_FIELDS)


def listing_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Coordinate texts of each listing page's map (NULL without a map)."""
    raw = extract_fields(listing_pages(_pages(spark, base)).select("page_id", "html"), fields=False)
    return raw.select("page_id", extract_coordinates("map_markup").alias("coordinates"))


def fetch_rejects(kept: DataFrame, pages: DataFrame) -> DataFrame:
    """Kept links with no opened page of the same run date and url."""
    urls = kept.select("run_date", F.concat("site", "href").alias("url")).distinct()
    opened = _opened(pages).select("run_date", "url")
    return urls.join(opened, ["run_date", "url"], "left_anti")


def listing_fetch_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Links kept by the suppression fold that could not be opened; the CSV side
    list is written only when there are any."""
    pages = _pages(spark, base)
    kept = suppressed_links(result_links(pages), ["page_no", "pos", "page_id"])
    rejects = checkpointed(fetch_rejects(kept, pages))  # written and returned from one parse
    write_rejects(rejects, _run_folder(spark, "listing_fetch_rejects", base), column="url")
    return rejects


def _run_folder(spark: SparkSession, name: str, base: str) -> str:
    """A new folder for the side list of this run, so that an earlier list never passes for its own."""
    return f"{table_path(spark, name, base)}/{uuid.uuid4()}"


def render_list(c):
    """A list of texts in the list notation of the landed CSV files, e.g. ``['a', 'b']``."""
    quoted = F.transform(c, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.when(c.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


LANDED_COLUMNS = ["run_date", "shard", "landed_at", "row_no", *RECORD_FIELDS]


def harvest(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and rejects of the whole harvest of every run date in ``pages``.

    Records have the layout of landed shard files: run date, shard (1 for
    search pages 1-100, 2 for 101-200, ...), the fetch time of the listing
    page as ``landed_at``, the line number ``row_no`` within the shard, and
    the seven text fields with the coordinates in list notation.
    """
    links = expand_links(result_links(pages), pages)
    # The kept links feed both the records and the rejects; a checkpoint
    # keeps the parse and the fold to one run.
    kept = checkpointed(suppressed_links(links, ["page_no", "pos", "sub_pos", "page_id"]))
    # The copy to use is chosen from the page table, so every page is parsed once.
    first = listing_pages(pages).groupBy("run_date", "url").agg(F.min("page_id").alias("page_id"))
    records = with_missing_values(listing_fields(pages).join(first.select("page_id"), "page_id", "left_semi"))
    wanted = kept.withColumn("url", F.concat("site", "href"))
    landed = (wanted.join(records.drop("page_id"), ["run_date", "url"])
              .withColumn("coordinates", F.coalesce(render_list(F.col("coordinates")),
                                                    F.lit(MISSING_VALUES_SINGLE["coordinates"])))
              .withColumn("shard", (F.col("shard") + 1).cast("int"))
              .withColumn("landed_at", F.col("fetched_at"))
              .withColumn("row_no", F.col("seq").cast("bigint")))
    return landed.select(*LANDED_COLUMNS), fetch_rejects(kept, pages)


def harvest_listings(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole harvest and land it as a snapshot partitioned by run date and shard.

    The snapshot has the layout the daily clean-up reads.  A rerun replaces
    only the (run_date, shard) partitions it produces.  Rejected links go to
    a CSV side list when there are any.
    """
    records, rejects = harvest(_pages(spark, base))
    path = table_path(spark, "listing_snapshot", base)
    write_snapshot(records, path, ["run_date", "shard"])
    write_rejects(rejects, _run_folder(spark, "listing_snapshot_rejects", base), column="url")
    return spark.read.schema(records.schema).parquet(path).select(*LANDED_COLUMNS)


# ---- search cards ---------------------------------------------------------

def search_card_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every price, bedroom count, badge, neighbourhood and city on search result pages."""
    return extract_repeated(search_pages(_pages(spark, base)))


def listing_card_specs(spark: SparkSession, base: str) -> DataFrame:
    """Card specification items reshaped into rows of area, bedroom, suite, bathroom, garage."""
    items = extract_spec_items(search_pages(_pages(spark, base)))
    cleaned = items.withColumn("items", F.transform("items", lambda x: strip_units(x)))
    return chunk_to_records(cleaned, "items", SPEC_NAMES)


# ---- landed shards --------------------------------------------------------

def _raw(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, base, "raw_listings")


def snapshot_check(raw: DataFrame, expected=EXPECTED_SHARDS) -> DataFrame:
    """Per run date: shards present, row count, expected shards missing, completeness."""
    present = [F.max((F.col("shard") == s).cast("int")).alias(f"__has{s}") for s in expected]
    per_day = raw.groupBy("run_date").agg(F.countDistinct("shard").cast("int").alias("shards"),
                                          F.count(F.lit(1)).alias("rows"), *present)
    missing = F.array_compact(F.array(*[F.when(F.col(f"__has{s}") == 0, F.lit(s)) for s in expected]))
    return (per_day.withColumn("missing_shards", missing)
            .withColumn("complete", F.size("missing_shards") == 0)
            .select("run_date", "shards", "rows", "missing_shards", "complete"))


def listing_snapshot_check(spark: SparkSession, base: str) -> DataFrame:
    """Which shards of each run date have landed, which are missing, and row counts."""
    return snapshot_check(_raw(spark, base))


TEXT_FIELDS = RECORD_FIELDS


def clean_rows(raw: DataFrame) -> DataFrame:
    """The clean-up rules, in order, over rows of any set of run dates.

    Strip padding, relabel new developments, count rows equal in all seven
    text fields once per run date, then clean the address and reformat price
    and area.  Deduplication precedes the address clean-up, so equal output
    rows may repeat.
    """
    stripped = raw.withColumns({c: strip_whitespace(c) for c in ("price", "property_type", "area")})
    labelled = stripped.withColumn("property_type", canonical_label("property_type"))
    unique = labelled.dropDuplicates(["run_date", *TEXT_FIELDS])
    return unique.select(
        "run_date", "property_type", "bedroom", "bathroom", format_area_br("area").alias("area"),
        strip_street_prefix(remove_placeholders("address")).alias("address"),
        "coordinates", format_price_br("price").alias("price"))


def complete_days(raw: DataFrame, expected=EXPECTED_SHARDS) -> tuple[DataFrame, DataFrame]:
    """Rows of run dates with every expected shard, and the check of all dates."""
    check = snapshot_check(raw, expected)
    ok = broadcast_if_small(check.where("complete").select("run_date"))
    return raw.join(ok, "run_date", "left_semi"), check


def clean_listings(spark: SparkSession, base: str) -> DataFrame:
    """Merge, deduplicate and normalise each complete run date; one output per date.

    Dates missing a shard are refused: they are reported in the snapshot
    check written beside the output and in the log, and left out.  The
    output is partitioned by run date, and a rerun replaces only the dates
    it writes.  The result holds the dates that are complete now, whatever
    else the output has from earlier runs.
    """
    raw = _raw(spark, base)
    check_path = table_path(spark, "listing_snapshot_check", base)
    snapshot_check(raw).write.mode("overwrite").parquet(check_path)
    check = spark.read.parquet(check_path)
    complete = broadcast_if_small(check.where("complete").select("run_date"))
    for r in check.where(~F.col("complete")).select("run_date", "missing_shards").toLocalIterator():
        log.warning("run date %s refused: shard(s) %s missing", r["run_date"], r["missing_shards"])
    path = table_path(spark, "listings_clean", base)
    cleaned = clean_rows(raw.join(complete, "run_date", "left_semi"))
    write_snapshot(cleaned, path, ["run_date"])
    return (spark.read.schema(cleaned.schema).parquet(path).join(complete, "run_date", "left_semi")
            .select("run_date", *TEXT_FIELDS))


# Headers of the daily CSV files, in the order of RECORD_FIELDS, and the cells that count as missing.
CSV_HEADERS = ("property type", "bedroom", "bathroom", "m²", "address", "lat & long", "price")
CSV_MISSING = ("", "NA", "NaN")


def csv_snapshot(spark: SparkSession, rows: DataFrame, path: str, keys: dict[str, str]) -> DataFrame:
    """Land the text fields of ``rows`` as CSV, a folder for each value of ``keys`` (name: type), and read them back."""
    headed = rows.select(*keys, *[F.col(c).alias(h) for c, h in zip(TEXT_FIELDS, CSV_HEADERS)])
    write_csv_snapshot(headed, path, list(keys))
    schema = StructType()
    for name, kind in [*((c, "string") for c in TEXT_FIELDS), *keys.items()]:
        schema = schema.add(name, kind)
    return read_csv(spark, path, schema, missing=CSV_MISSING)


def daily_listing_csv(spark: SparkSession, base: str) -> DataFrame:
    """The daily clean-up on CSV files: shards land as CSV, complete dates are merged, cleaned and written as CSV.

    Cells that are empty, NA or NaN read as NULL at either reading.  Dates
    missing a shard are refused and logged; a rerun replaces only the files
    of the dates it writes.
    """
    path = table_path(spark, "daily_listing_csv", base)
    landed = csv_snapshot(spark, _raw(spark, base), f"{path}/landed", {"run_date": "date", "shard": "integer"})
    landed = landed.join(_raw(spark, base).select("run_date", "shard").distinct(), ["run_date", "shard"], "left_semi")
    check = checkpointed(snapshot_check(landed))
    for r in check.where(~F.col("complete")).select("run_date", "missing_shards").toLocalIterator():
        log.warning("run date %s refused: shard(s) %s missing", r["run_date"], r["missing_shards"])
    complete = broadcast_if_small(check.where("complete").select("run_date"))
    cleaned = clean_rows(landed.join(complete, "run_date", "left_semi"))
    daily = csv_snapshot(spark, cleaned, f"{path}/daily", {"run_date": "date"})
    return daily.join(complete, "run_date", "left_semi").select("run_date", *TEXT_FIELDS)


def publish_listings_table(spark: SparkSession, base: str, table: str = "real_estate_listings") -> DataFrame:
    """Publish every landed record with a contiguous index and read the table back."""
    indexed = with_row_index(_raw(spark, base), ["run_date", "shard", "row_no"], name="index")
    rows = indexed.select("index", "run_date", "shard", *RECORD_FIELDS)
    status = publish_table(spark, rows, table, table_path(spark, table, base))
    log.info("publish %s: %s", table, status)
    return published_table(spark, table)


def listing_changes(published: DataFrame, current: DataFrame) -> DataFrame:
    """Listings that are new, gone or have another price text, by url."""
    old = published.select("url", F.col("price").alias("old_price"), F.lit(True).alias("was"))
    new = current.select("url", F.col("price").alias("new_price"), F.lit(True).alias("is"))
    change = (F.when(F.col("was").isNull(), "new").when(F.col("is").isNull(), "gone")
              .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "price"))
    return (old.join(new, "url", "full").select("url", change.alias("change"), "old_price", "new_price")
            .where("change is not null"))


def published_listings_sync(spark: SparkSession, base: str, table: str = "current_listings") -> DataFrame:
    """Publish each day's listings in turn and return what changed against the table as it stood.

    Each day's changes are written before its listings replace the table,
    which at the end holds those of the last day.  Of several records of a
    url on one day, the one with the lowest page_id counts.
    """
    fields = F.struct("page_id", *RECORD_FIELDS)
    records = checkpointed(listing_records(spark, base).groupBy("run_date", "url")
                           .agg(F.min_by(fields, "page_id").alias("r")).select("run_date", "url", "r.*"))
    location, folder = table_path(spark, table, base), _run_folder(spark, "listing_changes", base)
    publish_table(spark, records.drop("run_date").limit(0), table, location)
    days = [r.run_date for r in records.select("run_date").distinct().orderBy("run_date").collect()]
    for day in days:
        current = records.where(F.col("run_date") == day).drop("run_date")
        (listing_changes(published_table(spark, table), current)
         .write.parquet(f"{folder}/run_date={day}"))
        publish_table(spark, current, table, location)
    schema = "url string, change string, old_price string, new_price string, run_date date"
    if not days:
        return spark.createDataFrame([], schema).select("run_date", "url", "change", "old_price", "new_price")
    return spark.read.schema(schema).parquet(folder).select("run_date", "url", "change", "old_price", "new_price")


def price_value(c):
    """Number of a cleaned Brazilian price text ('1.322.000,00' is 1322000.0).

    NULL if unreadable, and for 0, which marks a missing price.
    """
    return F.nullif(F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit(".")).try_cast("double"), F.lit(0.0))


def listing_price_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned listings per run date and city with the lowest, mean and highest price.

    Built on the clean-up of complete run dates; the city is the last
    comma-separated part of the cleaned address, and prices that do not
    read as numbers, and the '0' that marks a missing one, count in
    ``listings`` but not in the price columns.
    """
    rows, _ = complete_days(_raw(spark, base))
    cleaned = clean_rows(rows)
    city = F.substring_index(F.col("address"), ", ", -1)
    price = price_value(F.col("price"))
    return (cleaned.groupBy("run_date", city.alias("city"))
            .agg(F.count(F.lit(1)).alias("listings"), F.min(price).alias("min_price"),
                 F.avg(price).alias("avg_price"), F.max(price).alias("max_price")))


def listing_price_median_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Median cleaned price per run date and city: the middle price, the lower one of two.

    Same rows as ``listing_price_by_city``.  Equal prices are counted
    first, so a city holding a large share of the listings brings one row
    for each distinct price to the running count that finds the middle.
    """
    rows, _ = complete_days(_raw(spark, base))
    city = F.substring_index(F.col("address"), ", ", -1)
    counts = (clean_rows(rows).groupBy("run_date", city.alias("city"), price_value(F.col("price")).alias("price"))
              .agg(F.count("price").alias("rows")).withColumn("n", F.when(F.col("price").isNotNull(), F.col("rows")).otherwise(0)))
    group = Window.partitionBy("run_date", "city")
    reached = 2 * F.sum("n").over(group.orderBy("price")) >= F.sum("n").over(group)
    return (counts.withColumn("reached", reached).groupBy("run_date", "city")
            .agg(F.sum("n").alias("priced_listings"), F.min(F.when(F.col("reached"), F.col("price"))).alias("median_price")))


def price_intervals(records: DataFrame) -> DataFrame:
    """Longest runs of days on which a url was offered at the same price text.

    Within a url and price, the day number less the row number stays the
    same as long as no day is missing.
    """
    daily = records.groupBy("url", "run_date").agg(F.min_by("price", "page_id").alias("price"))
    row = F.row_number().over(Window.partitionBy("url", "price").orderBy("run_date"))
    return (daily.withColumn("run", F.unix_date("run_date") - row).groupBy("url", "price", "run")
            .agg(F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"), F.count("*").cast("int").alias("days"))
            .select("url", "first_day", "last_day", "days", "price"))


def listing_price_history(spark: SparkSession, base: str) -> DataFrame:
    """From which day to which day every listing was offered at which price."""
    return price_intervals(listing_records(spark, base))


def pages_beside_maps(pages: DataFrame) -> DataFrame:
    """The listing pages of each run date and the maps found on them, side by side by position.

    An extraction that joins its lists by position gives a page the map
    beside it here: that of another page, as soon as a page has no map or
    more than one.
    """
    opened = listing_pages(pages)
    maps = extract_maps(opened).select("run_date", F.col("page_id").alias("map_page_id"), "nth",
                                       extract_coordinates(F.coalesce("map_markup", F.lit(""))).alias("coordinates"))
    sides = zip_by_position([opened.select("run_date", "page_id"), maps], [["page_id"], ["map_page_id", "nth"]], ("run_date",))
    return sides.select("run_date", "position", "page_id", "map_page_id", "coordinates",
                        (~F.col("page_id").eqNullSafe(F.col("map_page_id"))).alias("misplaced"))


def misplaced_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Which listings receive another listing's coordinates when lists are joined by position."""
    return pages_beside_maps(_pages(spark, base))
