"""Text column expressions: dates, splits, recodes and whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import sql_text_key, to_col


def as_date(c) -> Column:
    """Calendar date of a timestamp, time dropped."""
    return F.to_date(to_col(c))


def split_first(c, sep: str = ",") -> tuple[Column, Column]:
    """Text before and after the first ``sep``, untrimmed.

    Without ``sep`` the first part is the whole text and the second NULL.
    """
    col = to_col(c)
    at = F.instr(col, sep)
    head = F.when(at > 0, F.substring_index(col, sep, 1)).otherwise(col)
    tail = F.when(at > 0, col.substr(at + F.lit(len(sep)), F.length(col)))
    return head, tail


def dotted_parts(c) -> Column:
    """Parts of an address with commas read as dots, split at every dot."""
    return F.split(F.translate(to_col(c), ",", "."), r"\.", -1)


def part_from_right(c, n: int) -> Column:
    """The n-th dot-separated part counted from the right, as an object name is parsed.

    Commas count as dots.  A part that does not exist or is empty gives NULL,
    and a name of more than four parts gives NULL for every part.
    """
    parts = dotted_parts(c)
    size = F.size(parts)
    value = F.when((size <= 4) & (size >= n), F.element_at(parts, -n))
    return F.when(value != "", value)


def strip_whitespace(c) -> Column:
    """Remove all Unicode whitespace, newlines included, from both ends."""
    return F.regexp_replace(to_col(c), r"(?U)\A\s+|\s+\z", "")


def recode(c, mapping: dict[str, str]) -> Column:
    """Map values case-insensitively (trailing spaces ignored); others unchanged."""
    col = to_col(c)
    key = sql_text_key(col)
    out = None
    for old, new in mapping.items():
        cond = key == F.lit(old.rstrip(" ").lower())
        out = F.when(cond, F.lit(new)) if out is None else out.when(cond, F.lit(new))
    return col if out is None else out.otherwise(col)


def release_year(c) -> Column:
    """First four characters after the last ``', '`` of a release text, kept as text."""
    return F.substring(F.substring_index(to_col(c).cast("string"), ", ", -1), 1, 4)


def date_stamp(c) -> Column:
    """A date written month.day.year, as snapshot file names carry it."""
    return F.date_format(to_col(c), "MM.dd.yyyy")
