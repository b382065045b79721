"""Text clean-up of landed property listings.

The vocabularies below are the site's own wording and the clean-up rules
applied to it; they are kept as plain text so they can be reviewed.
Patterns are Java regular expressions; ``(?U)`` gives Unicode classes for
``\\w``, ``\\d``, ``\\s`` and ``\\b`` and ``(?d)`` makes ``.`` stop only at
``\\n``, so they read text the way the listing site's own tools did.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import to_col

# Token that marks a new-development listing type, and the label it becomes
# (the label's spelling is the one downstream reports already use).
NEW_DEVELOPMENT_TOKEN = "NewResidentialDevelopment"
NEW_DEVELOPMENT_LABEL = "New Residentia Development"

# Placeholders the site prints instead of an address, removed in this order.
ADDRESS_PLACEHOLDERS = ("ENDEREÇO NÃO INFORMADO, ", ", Address available on request")

# Street-type words that start a street part of an address, in the order the
# prefixes are cut; a '.' in a word matches any character.  A final pass cuts
# through the first ', ' after the last digit.
STREET_MARKERS = ("Rua", "Rodovia", "Estrada", "Rod.", "Avenida", "Av.")

# Unit words on search-card specification items, removed (each with the space
# before it) in this order, with all dots removed after the first five.
SPEC_UNITS_BEFORE_DOTS = ("quartos", "suítes", "m²", "banheiros", "garagens")
SPEC_UNITS_AFTER_DOTS = ("suíte", "banheiro", "garagem", "quarto")

# The currency prefix of a printed price, optionally preceded by 'From'.
_PRICE_PREFIX = r"(?U)\A(?:From\s*)?(?:BRL\s*)?(?:R\$\s*)?"

# Coordinates inside map markup: a non-digit, two digits, any character, six digits.
COORDINATE_PATTERN = r"(?Ud)\D\d{2}.\d{6}"
# A stricter reading that accepts one- to three-digit signed degrees.
COORDINATE_PATTERN_FIXED = r"-?\d{1,3}\.\d+"


def cut_start(c, marker: str, through: str = "", new: str = "") -> Column:
    """Replace the start of a text by ``new``, as far as its last ``marker``.

    With ``through``, the cut goes on to the next ``through`` behind the
    marker, and only markers that have one count.  A text without such a
    marker stays as it is.  ``marker`` is a pattern, ``through`` plain text.
    """
    onward = rf".*?\Q{through}\E" if through else ""
    return F.regexp_replace(to_col(c), rf"(?Ud)\A.*{marker}{onward}", new)


def canonical_label(c, token: str = NEW_DEVELOPMENT_TOKEN, label: str = NEW_DEVELOPMENT_LABEL) -> Column:
    """Replace everything up to and including the last whole-word ``token`` by ``label``."""
    return cut_start(c, rf"\b{token}\b", new=label)


def remove_placeholders(c, phrases=ADDRESS_PLACEHOLDERS) -> Column:
    """Delete every occurrence of each placeholder phrase, in order."""
    out = to_col(c)
    for phrase in phrases:
        out = F.replace(out, F.lit(phrase), F.lit(""))
    return out


def strip_street_prefix(c, markers=STREET_MARKERS, digits: bool = True) -> Column:
    """Cut street prefixes off an address, one pass per marker.

    Each pass deletes from the start of the text through the first ``', '``
    that follows the marker's last occurrence having one.  A marker must start
    a word and be followed by a space and a word character.  The last pass,
    when ``digits`` is set, uses any digit as the marker.
    """
    out = to_col(c)
    for word in markers:
        out = cut_start(out, rf"\b{word} (?=\w)", through=", ")
    return cut_start(out, r"\d", through=", ") if digits else out


def format_price_br(c) -> Column:
    """Price text in Brazilian notation: grouping commas become dots, ',00' appended."""
    return F.concat(F.translate(to_col(c), ",", "."), F.lit(",00"))


def format_area_br(c, fixed: bool = False) -> Column:
    """Area text: commas become dots, then a final character plus two digits is dropped.

    The character is a wildcard, so whole numbers such as '120' lose their
    last three characters; ``fixed=True`` drops only a literal '.dd'.
    """
    dotted = F.translate(to_col(c), ",", ".")
    pattern = r"(?U)\.\d{2}$" if fixed else r"(?Ud).\d{2}$"
    return F.regexp_replace(dotted, pattern, "")


def strip_currency(c) -> Column:
    """Printed price without padding and the 'From BRL R$' prefix; commas kept."""
    trimmed = F.regexp_replace(to_col(c), r"(?U)\A\s+|\s+\z", "")
    return F.regexp_replace(trimmed, _PRICE_PREFIX, "")


def extract_coordinates(c, fixed: bool = False) -> Column:
    """First two coordinate-looking substrings of map markup, as a list of text."""
    pattern = COORDINATE_PATTERN_FIXED if fixed else COORDINATE_PATTERN
    found = F.regexp_extract_all(to_col(c), F.lit(pattern), 0)
    return F.when(to_col(c).isNotNull(), F.slice(found, 1, 2))


def strip_units(c, before=SPEC_UNITS_BEFORE_DOTS, after=SPEC_UNITS_AFTER_DOTS) -> Column:
    """Remove unit words (each with its leading space) and dots from a spec item."""
    out = to_col(c)
    for unit in before:
        out = F.replace(out, F.lit(" " + unit), F.lit(""))
    out = F.replace(out, F.lit("."), F.lit(""))
    for unit in after:
        out = F.replace(out, F.lit(" " + unit), F.lit(""))
    return out
