"""Nearest neighbours by inner product with an adaptive dimension scan.

Every vector belongs to the list of its nearest centroid; a query visits the
lists nearest to it, as many as a sample needs to reach its neighbours.  The
number of lists grows with the table.  Inside a list, vectors are rotated at random and
compared a block of columns at a time.  After each block a hypothesis test
asks whether the partial distance, scaled up to all dimensions, still leaves
a candidate among the best found so far; most are given up early.  What
survives is scored exactly, in double precision on the original vectors.

Lists with many members or many queries are split into blocks of bounded
size, so no task holds a whole list.

Defined results: vectors that are null, zero or hold null or non-finite
components neither ask nor answer.  Rows that share an id are one vector.
Vectors of different lengths are never compared.  Equal scores go to the
smaller id.  With fewer than ``k`` candidates all are returned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftscope.llm.vectors import blocks, by_length, directions, matrix, sample, usable
from draftscope.sources.tables import read_table

NEIGHBOURS = 20
# The centroids are fitted on this many vectors, or so many for each list if that is more; all vectors are indexed.
FITTED, FITTED_PER_LIST = 20_000, 16
LEAST_LISTS, MOST_LISTS = 32, 4_096
# Share of the neighbours whose lists a query must visit, measured with so many vectors of the sample.
REACHED, ASKED = 0.98, 512
CANDIDATE_BLOCK, QUERY_BLOCK = 8_192, 1_024
COLUMNS = 16
# Strictness of the test, in standard errors of a partial distance.
DOUBT = 2.1


@dataclass
class Index:
    """Centroids of the lists, how many of them a query visits, and the random rotation."""

    centroids: np.ndarray
    visited: int
    rotation: np.ndarray


def lists_to_visit(vectors: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query visits to reach ``REACHED`` of its neighbours within ``vectors``.

    The neighbours in the whole table are nearer than those in a sample, so no more lists are needed for them.
    """
    asked = vectors[:ASKED]
    scores = asked @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    k = min(k, len(vectors) - 1)
    if not k:
        return len(centroids)
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    home = (vectors @ centroids.T).argmax(axis=1)
    place = np.argsort(np.argsort(-(asked @ centroids.T), axis=1, kind="stable"), axis=1)
    return 1 + int(np.quantile(np.take_along_axis(place, home[near], axis=1), REACHED, method="higher"))


def fit(vectors: DataFrame, k: int = NEIGHBOURS, rounds: int = 8) -> Index:
    """Centroids from a bounded sample, by k-means on directions."""
    lists = int(np.clip(np.sqrt(vectors.count()) / 4, LEAST_LISTS, MOST_LISTS))
    found = sample(vectors, max(FITTED, FITTED_PER_LIST * lists))
    points = directions(found)
    centroids = points[:lists].copy()
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        for i in range(len(centroids)):
            total = points[nearest == i].sum(axis=0)
            if np.linalg.norm(total) > 0:
                centroids[i] = total / np.linalg.norm(total)
    rotation, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(points.shape[1],) * 2))
    return Index(centroids, lists_to_visit(found, centroids, k), rotation)


def _visits(vectors: DataFrame, index: Index, lists: int, sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """Each vector with the ``lists`` lists nearest to it, and further ones until they hold ``least`` vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(index.centroids)

    def nearest(rows: pd.Series) -> pd.Series:
        order = np.argsort(-(matrix(rows) @ shared.value.T), axis=1, kind="stable").astype(np.int32)
        if sizes is None:
            return pd.Series(list(order[:, :lists]))
        short = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1)
        return pd.Series([row[: max(lists, n + 1)] for row, n in zip(order, short)])

    return vectors.withColumn("list", F.explode(F.pandas_udf(nearest, "array<int>")("embedding")))


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best points of a block for each query: query index, id and exact score."""
    size = points.shape[1]
    order = np.argsort(ids, kind="stable")
    points, ids = points[order], ids[order]
    # Partial distances are taken in single precision, so lengths are first brought to at most one.
    length_q, length_p = np.linalg.norm(queries, axis=1), np.linalg.norm(points, axis=1)
    unit = length_q * length_p.max()
    turned_q = (queries / length_q[:, None] @ rotation).astype(np.float32)
    turned_p = (points / length_p.max() @ rotation).astype(np.float32)
    square_q, square_p = np.ones(len(queries)), (length_p / length_p.max()) ** 2
    steps = [*range(COLUMNS, size, COLUMNS), size]
    slack = 1e-5
    score = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    first, width = 0, 4 * k
    while first < len(points):
        # Small tiles first: they set the bar that later ones must pass.
        tile = slice(first, first + width)
        first, width = first + width, min(4 * width, 1_024)
        bar = score[:, -1] / unit - slack
        reach = np.where(np.isfinite(bar)[:, None], square_q[:, None] + square_p[tile] - 2 * bar[:, None], np.inf)
        part = np.zeros(reach.shape, dtype=np.float32)
        q, p = np.nonzero(query_ids[:, None] != ids[tile])
        dense, done = True, 0
        for end in steps:
            columns = slice(done, end)
            if dense:
                part += turned_q[:, columns] @ turned_p[tile, columns].T
                partial = part[q, p]
            else:
                partial = partial + np.einsum("ij,ij->i", turned_q[q, columns], turned_p[tile][p, columns])
            done = end
            if end < size:
                seen_q = (turned_q[:, :end] ** 2).sum(axis=1)
                seen_p = (turned_p[tile, :end] ** 2).sum(axis=1)
                distance = seen_q[q] + seen_p[p] - 2 * partial
                alive = distance * (size / end) <= (1 + DOUBT / np.sqrt(end)) ** 2 * reach[q, p]
            else:
                alive = partial >= bar[q]
            q, p, partial = q[alive], p[alive], partial[alive]
            dense = dense and q.size > part.size // 8
        exact = np.empty(q.size)
        for i in range(0, q.size, 1 << 16):
            some = slice(i, i + (1 << 16))
            exact[some] = (queries[q[some]] * points[tile][p[some]]).sum(axis=1)
        touched = np.unique(q)
        if touched.size:
            all_q = np.concatenate([q, np.repeat(touched, k)])
            all_s = np.concatenate([exact, score[touched].ravel()])
            all_i = np.concatenate([ids[tile][p], found[touched].ravel()])
            rank = np.lexsort((all_i, -all_s, all_q))
            starts = np.searchsorted(all_q[rank], touched)
            taken = rank[starts[:, None] + np.arange(k)]
            score[touched], found[touched] = all_s[taken], all_i[taken]
    q, place = np.nonzero(np.isfinite(score))
    return q, found[q, place], score[q, place]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    A query is not its own neighbour: the vector of the same id is left out.
    """
    queries = usable(queries)
    found = [
        _nearest_of_length(same, queries.where(F.size("embedding") == length), k)
        for length, same in by_length(usable(vectors)).items()
    ]
    schema = "query_id long, rank int, vec_id long, score double"
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], schema)


def _nearest_of_length(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    index = fit(vectors, k)
    lists = len(index.centroids)
    placed = _visits(vectors, index, 1)
    held = np.zeros(lists, dtype=np.int64)
    for row in placed.groupBy("list").count().collect():  # one row for each of the few lists
        held[row["list"]] = row["count"]
    # A query finds itself too, so it needs one vector more.
    asked = _visits(queries, index, index.visited, held, k + 1)
    # One row per list: how many blocks its members and its queries fill.
    members = placed.groupBy("list").agg(blocks(F.count("*"), CANDIDATE_BLOCK).alias("member_blocks"))
    askers = asked.groupBy("list").agg(blocks(F.count("*"), QUERY_BLOCK).alias("query_blocks"))
    sizes = F.broadcast(members.join(askers, "list"))

    def block(n: str):
        return F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    left = placed.join(sizes, "list").withColumn("member", block("member_blocks")).withColumn("asker", every("query_blocks"))
    right = asked.join(sizes, "list").withColumn("asker", block("query_blocks")).withColumn("member", every("member_blocks"))
    rotation = index.rotation

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        members, askers = rows[~rows["asks"]], rows[rows["asks"]]
        if not len(members) or not len(askers):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = askers["vec_id"].to_numpy()
        q, found, score = best_matches(
            matrix(askers["embedding"]), ids, matrix(members["embedding"]), members["vec_id"].to_numpy(), rotation, k
        )
        return pd.DataFrame({"query_id": ids[q], "vec_id": found, "score": score})

    columns = ["list", "member", "asker", "vec_id", "embedding"]
    rows = left.select(*columns, F.lit(False).alias("asks")).union(right.select(*columns, F.lit(True)))
    found = rows.groupBy("list", "member", "asker").applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every row whose id is divisible by twenty."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
