"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

1. Every document becomes its set of distinct word shingles.  Documents
   with equal sets are one node from here on, so copies cost nothing more.
2. Two random permutations give all coordinates of a signature: one
   scatters the shingles over a ring of positions, the other holds a value
   for each position and is shifted by one for each further coordinate.
   The values that a shingle offers to all coordinates thus lie side by
   side, and a signature is the minimum over such rows.
3. Bands of the signature put sets into buckets.  Buckets with the same
   members count once.
4. Within a bucket all sets are compared exactly, by a product of their
   incidence matrix with itself.  Large buckets are dealt out in pairs of
   blocks.  Each group returns a spanning forest of its links, at most one
   link for each set, never the pairs.
5. Connected components of the forests are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import encoded, map_rows, shingle_hashes
from quarry.operators.components import connected_components
from quarry.session import checkpoint_root
from quarry.sources.tables import scan_table

# With 48 bands of 7 coordinates, two sets of similarity 0.8 miss each other
# in every band about once in 80,000 times; at 0.3, one pair in 100 meets.
BANDS, ROWS = 48, 7
# Positions on the ring that carries the second permutation.
RING_BITS = 20
# A group holds two blocks, each of about so many sets or shingles at most.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1_000_000
# Columns of the incidence matrix that are multiplied at a time, in cells.
MATRIX_CELLS = 8_000_000


class CirculantMinHash:
    """Signatures from one permutation of positions and circular shifts of another."""

    def __init__(self, coordinates: int, seed: int = 1):
        ring = np.random.default_rng(seed).permutation(1 << RING_BITS).astype(np.uint32)
        ring = np.concatenate([ring, ring[:coordinates - 1]])
        self.windows = np.lib.stride_tricks.sliding_window_view(ring, coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Minimum of each coordinate; the shingles' hashes are already a random permutation."""
        places = (shingles >> np.uint64(64 - RING_BITS)).astype(np.int64)
        best = self.windows[places[:4096]].min(axis=0)
        for start in range(4096, len(places), 4096):
            np.minimum(best, self.windows[places[start:start + 4096]].min(axis=0), out=best)
        return best


def _shingles(text, width: int) -> np.ndarray:
    return shingle_hashes(encoded(text).lower().split(), width)  # bytes.lower changes A-Z alone


def _set_id(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signed(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    hasher = CirculantMinHash(BANDS * ROWS)
    for batch in batches:
        counts, ids, bands = [], [], []
        for text in batch["text"]:
            shingles = _shingles(text, width)
            counts.append(len(shingles))
            ids.append(_set_id(shingles) if len(shingles) else None)
            if len(shingles):
                rows = hasher.signature(shingles).reshape(BANDS, ROWS)
                bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) - 2**63 for i, row in enumerate(rows)])
            else:
                bands.append(None)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": counts, "set_id": ids, "bands": bands})


def _sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [_shingles(text, width) for text in batch["text"]]
        yield pd.DataFrame({"set_id": [_set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]})


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Square matrix: whether 100 * intersection >= percent * union, for all pairs of distinct sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found > 1  # a shingle of one set alone adds to no intersection
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    step = max(1, MATRIX_CELLS // len(sets))
    for start in range(0, int(shared.sum()), step):
        end = min(start + step, int(shared.sum()))
        a, b = np.searchsorted(column, (start, end))
        cells = np.zeros((len(sets), end - start), np.float32)  # sums stay exact: a chunk has under 2**24 columns
        cells[owner[a:b], column[a:b] - start] = 1
        common += cells @ cells.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the graph whose adjacency matrix is ``linked``."""
    left, links = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root], stack = False, [root]
        while stack:
            node = stack.pop()
            near = np.flatnonzero(linked[node] & left)
            left[near] = False
            links.extend((node, int(x)) for x in near)
            stack.extend(near.tolist())
    return links


def near_duplicate_groups(documents: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shared word shingles.

    Two documents are linked when 100 * (shared shingles) >= ``percent`` *
    (shingles of either), over their distinct ``width``-word shingles with
    A-Z in lower case.  Shorter texts are one shingle.  Returns a row for
    each row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that links lead to) and ``kept`` (whether that is
    the document itself).

    A missing or empty text has no shingles and no links.  A row without
    doc_id takes no part: its component is null and it is kept.  Repeated
    rows are copies of each other.  Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    signed = map_rows(texts, lambda rows: _signed(rows, width),
                      "doc_id long, n_shingles long, set_id binary, bands array<long>").checkpoint()
    nodes = (signed.where("doc_id is not null and set_id is not null").groupBy("set_id")
             .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                  F.first("bands").alias("bands")))

    members = nodes.select("doc_id", "set_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    mark = F.xxhash64("set_id")
    buckets = (members.groupBy("band", "key")
               .agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("size"),
                    F.bit_xor(mark).alias("x"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y"))
               .where("sets > 1")
               .groupBy("sets", "size", "x", "y").agg(F.min(F.struct("band", "key")).alias("k"))
               .select("k.*", F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("size") / BLOCK_SHINGLES))
                       .cast("int").alias("blocks")))
    members = members.join(buckets, ["band", "key"]).select("doc_id", "set_id", "band", "key", "blocks").checkpoint()

    wanted = members.select("doc_id").distinct()
    sets = texts.join(wanted, "doc_id", "left_semi").mapInPandas(
        lambda rows: _sets(rows, width), "set_id binary, shingles binary").dropDuplicates(["set_id"])
    block = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    groups = (members.withColumn("block", block).withColumn("other", other)
              .select("set_id", "band", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      "blocks").where("blocks = 1 or i < j").drop("blocks").join(sets, "set_id"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = spanning_links(similar([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent))
        ids = group["set_id"].to_numpy()
        return pd.DataFrame({"a": [ids[a] for a, _ in found], "b": [ids[b] for _, b in found]})

    links = groups.groupBy("band", "key", "i", "j").applyInPandas(link, "a binary, b binary")
    parts = connected_components(links)
    first = nodes.select("set_id", "doc_id").join(parts.select(F.col("node").alias("set_id"), "component"), "set_id")
    least = first.groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    linked = parts.join(least, "component").select(F.col("node").alias("set_id"), "linked_id")
    copies = nodes.select("set_id", F.col("doc_id").alias("copy_id")).join(linked, "set_id", "left").checkpoint()
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("linked_id", "copy_id", "doc_id"))
    return (signed.drop("bands").join(copies, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, that with the smallest
    doc_id, and without repeated rows.  Five-word shingles and a similarity of 0.8 link documents."""
    kept = near_duplicate_groups(documents, width=5).where("kept and doc_id is not null").select("doc_id").distinct()
    named = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(documents.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(scan_table(spark, sf_dir, "documents"))
