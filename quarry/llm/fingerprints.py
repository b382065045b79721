"""Document fingerprints whose likeness follows edit distance (order MinHash).

A text is read as overlapping runs of three short pieces.  A run that occurs
again counts as another one, as each carries the number of its occurrence.
A hash deals the runs over 64 places and picks the two smallest at each.
Both are hashed together in the order in which the text has them, so a place
agrees between two texts only if they share both runs in the same order.
Plain MinHash notices neither repeats nor order.

Everything is one Spark expression on the text: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A piece is a word, or a part of a long one, with the white space before it.
PIECE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]{1,12}|[\x20\x09-\x0D]+"
PLACE_BITS = 6
# Numbers hold a hash in their upper bits and a position in the text in the lower ones.
POSITION_BITS = 24
POSITION = (1 << POSITION_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _upper(number: Column) -> Column:
    return F.shiftright(number, POSITION_BITS)


def _packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position.cast("long"))


def _earlier(runs: Column) -> Column:
    """For sorted ``runs``, how many equal ones stand before each.

    Counts are right up to a limit that doubles with each step, and a step
    is taken only while some count has reached the limit.
    """
    def doubled(counts: Column, bits: int) -> Column:
        if bits == POSITION_BITS:
            return counts
        limit = 1 << bits
        more = F.transform(counts, lambda n, i: F.when(n == limit, n + F.get(counts, i - limit)).otherwise(n))
        return F.when(F.array_max(counts) < limit, counts).otherwise(_let(more, lambda c: doubled(c, bits + 1)))

    repeated = F.transform(runs, lambda x, i: F.when(_upper(x) == _upper(F.get(runs, i - 1)), 1).otherwise(0))
    return _let(repeated, lambda c: doubled(c, 0))


def _numbered(runs: Column) -> Column:
    """Sorted ``runs`` in which each further occurrence of a run has a hash of its own."""
    same = lambda x, i: _upper(x) == _upper(F.get(runs, i - 1))

    def apart(again: Column) -> Column:
        further = _let(_earlier(again), lambda n: F.transform(
            again, lambda x, i: _packed(F.xxhash64(_upper(x), F.get(n, i) + 1), x.bitwiseAND(F.lit(POSITION)))))
        first = F.filter(runs, lambda x, i: ~F.coalesce(same(x, i), F.lit(False)))
        return F.when(F.size(again) == 0, runs).otherwise(F.sort_array(F.concat(first, further)))

    return _let(F.filter(runs, same), apart)


def _joined_pairs(runs: Column) -> Column:
    """The two smallest of the sorted ``runs`` at each place, hashed together in text order, below the place's number."""
    place = lambda x: F.shiftright(x, 64 - PLACE_BITS)
    smallest = F.filter(runs, lambda x, i: ~place(x).eqNullSafe(place(F.get(runs, i - 2))))

    def pairs(chosen: Column) -> Column:
        def code(x: Column, i: Column) -> Column:
            other = F.get(chosen, i + 1)
            both = (F.when(F.coalesce(place(x) != place(other), F.lit(True)), F.xxhash64(_upper(x)))
                    .when(x.bitwiseAND(F.lit(POSITION)) < other.bitwiseAND(F.lit(POSITION)), F.xxhash64(_upper(x), _upper(other)))
                    .otherwise(F.xxhash64(_upper(other), _upper(x))))
            first = F.coalesce(place(x) != place(F.get(chosen, i - 1)), F.lit(True))
            return F.when(first, F.shiftleft(place(x), 32 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(both, 32 + PLACE_BITS)).cast("int"))
        return F.array_compact(F.transform(chosen, code))

    return _let(smallest, pairs)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as up to 64 whole numbers, one for each place that got a run.

    Equal texts have equal fingerprints.  A missing or empty text has none of
    the numbers.  Short texts fill few places, so their likeness is coarse.
    Texts may have up to 16 million pieces before positions repeat.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    runs = _let(pieces, lambda p: F.sort_array(F.transform(
        p, lambda x, i: _packed(F.xxhash64(x, F.get(p, i + 1), F.get(p, i + 2)), i))))
    return _let(_let(runs, _numbered), _joined_pairs)


def likeness(one: Column, other: Column) -> Column:
    """Share of places at which two fingerprints agree, from 0 to 1; of two empty ones, 1."""
    places = F.greatest(F.size(one), F.size(other))
    return F.when(places == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / places)


def written(numbers: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits for each number."""
    return F.array_join(F.transform(numbers, lambda n: F.right(F.concat(F.lit("0000000"), F.hex(n)), F.lit(8))), "")
