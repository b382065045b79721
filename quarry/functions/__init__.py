"""Column expressions, all native Spark expressions (no Python per row)."""

from quarry.functions.common import ends_with_ci, sql_equals, sql_in, sql_text_key, to_col
from quarry.functions.listing import (
    canonical_label,
    extract_coordinates,
    format_area_br,
    format_price_br,
    remove_placeholders,
    strip_currency,
    strip_street_prefix,
    strip_units,
)
from quarry.functions.numbers import (
    is_malformed_integer,
    parse_integer,
    parse_number,
    parse_whole_number,
    percent,
    stay_revenue,
    truncate_to_long,
)
from quarry.functions.text import (
    as_date,
    date_stamp,
    dotted_parts,
    part_from_right,
    recode,
    release_year,
    split_first,
    strip_whitespace,
)

__all__ = [
    "as_date", "canonical_label", "date_stamp", "dotted_parts",
    "ends_with_ci", "extract_coordinates", "format_area_br",
    "format_price_br", "is_malformed_integer", "parse_integer", "parse_number",
    "parse_whole_number", "part_from_right", "percent", "recode", "release_year",
    "remove_placeholders", "split_first", "sql_equals", "sql_in",
    "sql_text_key", "stay_revenue", "strip_currency", "strip_street_prefix",
    "strip_units", "strip_whitespace", "to_col", "truncate_to_long",
]
