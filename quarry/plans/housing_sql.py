"""Reference SQL (DuckDB dialect) for the housing sale jobs."""

_FILLED = """
(SELECT s.* REPLACE (coalesce(s.PropertyAddress, f.fill) AS PropertyAddress)
 FROM housing_sales s
 LEFT JOIN (SELECT ParcelID, min(PropertyAddress) AS fill FROM housing_sales GROUP BY ParcelID) f
   ON s.ParcelID = f.ParcelID)
"""


def _part(n: int) -> str:
    parts = "string_split(replace(OwnerAddress, ',', '.'), '.')"
    return (f"(CASE WHEN len({parts}) <= 4 AND len({parts}) >= {n} "
            f"AND {parts}[len({parts}) - {n - 1}] <> '' THEN {parts}[len({parts}) - {n - 1}] END)")


_STREET = "(CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1) ELSE PropertyAddress END)"
_CITY = "(CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END)"

_CLEAN_SELECT = f"""
SELECT UniqueID, ParcelID, LandUse, SalePrice, LegalReference,
       CASE WHEN lower(rtrim(SoldAsVacant, ' ')) = 'y' THEN 'Yes'
            WHEN lower(rtrim(SoldAsVacant, ' ')) = 'n' THEN 'No' ELSE SoldAsVacant END AS SoldAsVacant,
       OwnerName, Acreage, LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath,
       CAST(SaleDate AS DATE) AS SaleDateConverted,
       {_STREET} AS PropertySplitAddress, {_CITY} AS PropertySplitCity,
       {_part(3)} AS OwnerSplitAddress, {_part(2)} AS CitySplitAddress, {_part(1)} AS StateSplitAddress
"""

CLEAN_HOUSING_SALES_SQL = f"{_CLEAN_SELECT} FROM {_FILLED}"

HOUSING_SALES_UPSERT_SQL = CLEAN_HOUSING_SALES_SQL

HOUSING_SALES_DEDUPLICATED_SQL = f"""
{_CLEAN_SELECT} FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate,
                                              LegalReference ORDER BY UniqueID) AS rn FROM {_FILLED})
  WHERE rn = 1)
"""

HOUSING_DUPLICATE_MARKS_SQL = f"""
SELECT UniqueID, CAST(row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate,
                                        LegalReference ORDER BY UniqueID) AS INTEGER) AS row_num
FROM {_FILLED}
"""

PROPERTY_ADDRESS_FILL_SQL = f"SELECT UniqueID, ParcelID, PropertyAddress FROM {_FILLED}"

PROPERTY_ADDRESS_PARTS_SQL = f"""
SELECT UniqueID, {_STREET} AS PropertySplitAddress, {_CITY} AS PropertySplitCity FROM {_FILLED}
"""

OWNER_ADDRESS_PARTS_SQL = f"""
SELECT UniqueID, {_part(3)} AS OwnerSplitAddress, {_part(2)} AS CitySplitAddress,
       {_part(1)} AS StateSplitAddress FROM housing_sales
"""

SOLD_AS_VACANT_COUNTS_SQL = """
SELECT SoldAsVacant, count(SoldAsVacant) AS n FROM housing_sales GROUP BY SoldAsVacant ORDER BY n DESC
"""

HOUSING_VALUE_VS_AVERAGE_SQL = """
SELECT UniqueID, TotalValue, (SELECT avg(TotalValue) FROM housing_sales) AS ValueAVG FROM housing_sales
"""

SINGLE_FAMILY_VALUES_SQL = """
SELECT UniqueID, TotalValue FROM housing_sales
WHERE UniqueID IN (SELECT UniqueID FROM housing_sales WHERE lower(rtrim(LandUse, ' ')) = 'single family')
"""

HOUSING_GROUP_AVERAGE_SQL = """
SELECT UniqueID, TotalValue, avg(TotalValue) AS ValueAVG FROM housing_sales GROUP BY UniqueID, TotalValue
"""

HOUSING_SALES_BY_CITY_YEAR_SQL = f"""
SELECT trim(PropertySplitCity, ' ') AS city, CAST(year(SaleDateConverted) AS INTEGER) AS sale_year,
       count(*) AS sales, avg(SalePrice) AS avg_sale_price, sum(SalePrice) AS total_sale_price
FROM ({CLEAN_HOUSING_SALES_SQL}) GROUP BY 1, 2
"""

PARCEL_FILL_SUMMARY_SQL = """
SELECT ParcelID, count(*) AS sales, count(*) FILTER (WHERE PropertyAddress IS NULL) AS missing_address,
       count(DISTINCT PropertyAddress) AS distinct_addresses, min(PropertyAddress) AS fill_address
FROM housing_sales GROUP BY ParcelID
"""

HOUSING_RESALES_SQL = f"""
SELECT UniqueID, previous_UniqueID, ParcelID, CAST(SaleDateConverted - previous_date AS INTEGER) AS days_between,
       previous_SalePrice, SalePrice,
       (SalePrice - previous_SalePrice) / nullif(previous_SalePrice, 0) * 100 AS price_change_percent
FROM (SELECT *, lag(UniqueID) OVER w AS previous_UniqueID, lag(SaleDateConverted) OVER w AS previous_date,
             lag(SalePrice) OVER w AS previous_SalePrice
      FROM ({HOUSING_SALES_DEDUPLICATED_SQL}) WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDateConverted, UniqueID))
WHERE previous_UniqueID IS NOT NULL AND ParcelID IS NOT NULL
"""
