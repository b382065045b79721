"""Fingerprints against a plain version with counters, and their likeness under edits."""

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm.fingerprints import fingerprint, likeness, written


def hashed(*values) -> int:
    """Spark's ``xxhash64`` of texts, and of whole numbers given with their size in bytes."""
    seed = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else value[0].to_bytes(value[1], "little", signed=True)
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - 2**64 if seed >= 2**63 else seed


def plain_fingerprint(text):
    """Every run numbered by a counter; the two smallest of each place, hashed in text order."""
    pieces = re.findall(r"[ \t-\r]*[^ \t-\r]{1,12}|[ \t-\r]+", text or "")
    seen, places = Counter(), defaultdict(list)
    for at in range(len(pieces)):
        run = hashed(*pieces[at:at + 3]) >> 24
        if seen[run]:
            number = hashed((run, 8), (seen[run], 4)) >> 24
        else:
            number = run
        seen[run] += 1
        places[number >> 34].append((number, at))
    codes = []
    for place, runs in places.items():
        chosen = [(n, 8) for n, _ in sorted(sorted(runs)[:2], key=lambda r: r[1])]
        codes.append(f"{((place & 63) << 26) | ((hashed(*chosen) & (2**64 - 1)) >> 38):08X}")
    return sorted(codes)


def fingerprints(spark, texts):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(3)
    rows = table.select("i", written(fingerprint(F.col("text"))).alias("f")).collect()
    return [r.f for r in sorted(rows, key=lambda r: r.i)]


def test_fingerprints_equal_a_plain_version(spark):
    rng = random.Random(3)
    words = ["the", "of", "Straße", "x" * 40, "naïve", "a", "漢字" * 9, "end."]
    texts = [None, "", " ", "\n\t ", "one", " one", "a " * 3000, "z" * 5000, "same words again " * 200,
             *(rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=rng.choice([2, 9, 60, 900]))) for _ in range(40))]
    for text, got in zip(texts, fingerprints(spark, texts)):
        assert sorted(got[i:i + 8] for i in range(0, len(got), 8)) == plain_fingerprint(text), text


@pytest.fixture(scope="module")
def like(spark):
    def measure(one, other):
        row = spark.createDataFrame([(one, other)], "a string, b string")
        return row.select(likeness(*[fingerprint(F.col(c)) for c in "ab"])).first()[0]
    return measure


def test_likeness_follows_edits_order_and_repeats(like):
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(1200)]
    text = " ".join(words)
    one_changed, third_changed = " ".join([*words[:600], "new", *words[601:]]), " ".join([*words[:800], *map(str, range(400))])
    assert like(text, text) == like("", None) == 1 and like(text, "") == 0
    assert like(text, one_changed) > 0.9 > like(text, third_changed) > 0.15 > like(text, " ".join(map(str, range(1200))))
    blocks = [words[i:i + 60] for i in range(0, 1200, 60)]
    assert like(text, " ".join(w for block in reversed(blocks) for w in block)) < 0.65  # nearly the same runs, in another order
    assert like("again and " * 50, "again and " * 500) < 0.3
