"""Near-duplicate vectors through a pivot-permutation index.

A few vectors that lie well apart serve as reference points, the pivots.
They are chosen and ranked by direction from the mean vector, since
embeddings of one model often all resemble each other.
Every vector is described by its nearest pivots in order, and stands in the
inverted list of each of them.  Two vectors are candidates if their
descriptions share at least ``SHARED`` pivots; the cosine then decides.  A
pair that meets in several lists counts in the list of its smallest shared
pivot only.

Identical vectors are one entry with a count.  Long lists are compared block
against block.  A block pair returns the number of links of each vector and
one link to the smallest vector it hangs together with, never all pairs, so
the output grows with the vectors and not with the square of a group.

Defined results: vectors that are null, zero or hold null or non-finite
components link with nothing and are kept.  Rows that share an id are one
vector, and each of them gets its result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.llm.components import connected_components
from draftscope.llm.vectors import blocks, by_length, directions, matrix, sample, usable
from draftscope.session import checkpoint_root
from draftscope.sources.tables import read_table

COSINE = 0.95
# Pivots a vector is described by, and how many two candidates must share.
DESCRIBED_BY, SHARED = 8, 2
MAX_PIVOTS = 4_096
# Pivots more alike than this would order the vectors near them at random.
ALIKE = 0.6
BLOCK = 2_048


@dataclass
class Pivots:
    """Reference points of length one, as seen from the mean of all directions."""

    mean: np.ndarray
    points: np.ndarray


def pivots(vectors: DataFrame, count: int) -> Pivots:
    """About the square root of ``count`` reference points that lie apart, from a bounded sample."""
    wanted = int(min(MAX_PIVOTS, max(2 * DESCRIBED_BY, np.sqrt(count))))
    points = directions(sample(vectors, 8 * wanted))
    mean = points.mean(axis=0)
    points = points - mean
    length = np.linalg.norm(points, axis=1)
    points = points[length > 1e-9] / length[length > 1e-9, None]
    chosen = np.empty((wanted, points.shape[1]))
    n = 0
    for point in points:
        if n < wanted and (chosen[:n] @ point < ALIKE).all():
            chosen[n] = point
            n += 1
    # Vectors that all point the same way share one list.
    return Pivots(mean, chosen[:n] if n else np.zeros((1, mean.size)))


def _described(vectors: DataFrame, points: Pivots) -> DataFrame:
    """Adds ``near``: the numbers of the nearest pivots, nearest first."""
    shared = vectors.sparkSession.sparkContext.broadcast(points)

    def nearest(rows: pd.Series) -> pd.Series:
        order = np.argsort(-((directions(matrix(rows)) - shared.value.mean) @ shared.value.points.T), axis=1, kind="stable")
        return pd.Series(list(order[:, :DESCRIBED_BY].astype(np.int32)))

    return vectors.withColumn("near", F.pandas_udf(nearest, "array<int>")("embedding"))


def compare(pivot: int, a: pd.DataFrame, b: pd.DataFrame, same: bool) -> pd.DataFrame:
    """Links between two blocks of a pivot's list.

    Returns ``vec_id``, ``root`` (the smallest vector it is connected to
    here) and ``links`` (linked vectors, copies included).
    """
    x, y = directions(matrix(a["embedding"])), directions(matrix(b["embedding"]))
    near_x, near_y = (np.stack(t["near"].to_numpy()) for t in (a, b))
    # Few pairs are close enough, so pivots are counted for these alone.
    i, j = np.nonzero((x @ y.T) >= COSINE - 1e-9)
    if same:
        i, j = i[i < j], j[i < j]
    kept = np.empty(i.size, dtype=bool)
    for k in range(0, i.size, 1 << 16):
        p, q = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
        shared = (near_x[p][:, :, None] == near_y[q][:, None, :]).any(axis=2)
        # Candidates also share no pivot before this one: that list has them.
        earlier = (shared & (near_x[p] < pivot)).any(axis=1)
        exact = np.einsum("ij,ij->i", x[p], y[q])
        kept[k : k + (1 << 16)] = (shared.sum(axis=1) >= min(SHARED, near_x.shape[1])) & ~earlier & (exact >= COSINE)
    i, j = i[kept], j[kept]
    ids = np.concatenate([a["vec_id"], b["vec_id"]]).astype(np.int64)
    copies = np.concatenate([a["copies"], b["copies"]])
    ends = np.concatenate([i, j if same else j + len(a)]), np.concatenate([j if same else j + len(a), i])
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, ends[0], root[ends[1]])
        if (root == before).all():
            break
    links = np.bincount(ends[0], copies[ends[1]], minlength=ids.size)
    hit = np.flatnonzero(links)
    return pd.DataFrame({"vec_id": ids[hit], "root": root[hit], "links": links[hit].astype(np.int64)})


def linked(entries: DataFrame, points: Pivots) -> DataFrame:
    """``vec_id``, ``root`` and ``links`` of every pair of blocks that has links."""
    lists = _described(entries, points).withColumn("pivot", F.explode("near"))
    sizes = F.broadcast(lists.groupBy("pivot").agg(blocks(F.count("*"), BLOCK).alias("blocks")))
    own = lists.join(sizes, "pivot").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    # A block goes to its meetings with every block, itself included.
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "pivot", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        "block", "vec_id", "copies", "embedding", "near",
    )

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, first, second = key
        a, b = rows[rows["block"] == first], rows[rows["block"] == second]
        if not len(a) or not len(b):
            return pd.DataFrame({"vec_id": [], "root": [], "links": []})
        if first != second:
            return compare(pivot, a, b, False)
        return compare(pivot, a, a, True)

    return met.groupBy("pivot", "first", "second").applyInPandas(meet, "vec_id long, root long, links long")


def _grouped(fine: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of comparable vectors of one length."""
    entries = fine.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    points = pivots(entries, entries.count())
    found = linked(entries, points).checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("vec_id", "root"))
    entry = (
        entries.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left")
        .select(
            "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    return fine.join(entry, "embedding").select("vec_id", "n_links", "component_id")


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector."""
    checkpoint_root(vectors.sparkSession)
    fine = usable(vectors)
    groups = [_grouped(same) for same in by_length(fine).values()]
    none = fine.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    of_fine = reduce(DataFrame.unionByName, groups) if groups else none
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(of_fine, "vec_id", "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least ``COSINE``."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
