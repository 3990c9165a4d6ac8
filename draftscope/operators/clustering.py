"""Hero roles from k-means over per-match player statistics.

Rows are player rows with all six role statistics, as vectors in the order
kills, assists, deaths, gold per minute, last hits, xp per minute.  MLlib
draws the random initial centres; each round then adds up the rows of every
centre over blocks of numbers that stay cached.  Late rounds read only the rows
near a border between centres.  Cluster numbers are arbitrary,
so clusters are renamed by centre: ascending gold per minute (ties by the
other coordinates in vector order).  For three clusters the names are
support, ganker and carry.

The tolerance defaults to 0, so the fit iterates until no centre moves (or
the iteration cap is reached): each row then sits in its nearest centre's
cluster and each centre is the mean of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.clustering import KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from draftscope.functions.expressions import rounded_percentage
from draftscope.functions.vectors import dense_vector
from draftscope.operators.catalog import join_names
from draftscope.operators.examples import stat_vectors
from draftscope.operators.players import is_winner
from draftscope.schemas import ROLE_NAMES, ROLE_STATS
from draftscope.session import durable, settled

GPM = ROLE_STATS.index("gold_per_min")
# Distances between vectors and centres computed together.
DISTANCES_AT_ONCE = 100_000
# Up to so many centres, Spark expressions find the nearest one.
FEW_CENTERS = 8
# Rounds read only the rows near a border once so many steps of the last length
# come to less than this share of the distance between the closest centres.
STEPS_AHEAD, BORDER_SHARE = 8, 0.1


@dataclass
class RoleClustering:
    """A fitted clustering and its renamed clusters."""

    model: KMeansModel
    assigned: DataFrame          # clustered rows with ``cluster`` (renamed number)
    centers: DataFrame           # one row per cluster: name, size, coordinates
    clustered_rows: int
    names: list[str]
    scaler: StandardScalerModel | None = None
    converged: bool = True       # whether the fit ended before the iteration cap


def clustered_rows(matches: DataFrame, winners_only: bool = False) -> DataFrame:
    """Player rows with all six statistics, with ``features`` as a dense vector."""
    rows = stat_vectors(matches, extra_columns=("ingested_at", "radiant_win"), index_column="player_index")
    if winners_only:
        rows = rows.where(F.coalesce(is_winner(), F.lit(False)))
    return rows.withColumn("stats", F.col("features")).withColumn("features", dense_vector("features"))


def nearest_center(stats: Column, centers: list[list[float]], factors: list[float] | None = None) -> Column:
    """0-based number of the nearest centre (squared Euclidean), ties to the lower number.

    ``factors`` multiply the statistics first.
    """
    points = np.array(centers)
    scale = np.ones(points.shape[1]) if factors is None else np.array(factors)
    if len(centers) <= FEW_CENTERS:
        # So few distances are computed in place, without a copy of every row for Python.
        x = [F.get(stats, F.lit(i)) * factor for i, factor in enumerate(scale.tolist())]
        moves = [[column - value for column, value in zip(x, center)] for center in points.tolist()]
        distances = F.array(*[reduce(add, [move * move for move in center]) for center in moves])
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def nearest(*columns: pd.Series) -> pd.Series:
        x = [column.to_numpy() * factor for column, factor in zip(columns, scale)]
        distance = sum((x[i][:, None] - points[:, i]) ** 2 for i in range(len(scale)))
        return pd.Series(distance.argmin(axis=1).astype(np.int32))

    return F.pandas_udf(nearest, "int")(*[F.get(stats, F.lit(i)) for i in range(len(scale))])


def _narrowest(points: np.ndarray) -> np.ndarray:
    """``points`` in the smallest number type that holds them exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        for kind in (np.int16, np.int32, np.float32):
            narrow = points.astype(kind)
            if (narrow == points).all():
                return narrow
    return points


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of each batch as the bytes of one block of numbers, with their type and number."""
    for batch in batches:
        if batch.num_rows:
            points = _narrowest(batch["x"].flatten().to_numpy())
            yield pa.RecordBatch.from_pydict({
                "points": pa.array([points.tobytes()], pa.binary()), "kind": [points.dtype.str], "vectors": [batch.num_rows]
            })


def _doubles(block: tuple[bytes, str]) -> bytes:
    points, kind = block
    return np.frombuffer(points, kind).astype(float).tobytes()


def _sums(blocks: RDD, centers: np.ndarray) -> np.ndarray:
    """Per centre, the sum of the vectors nearest to it and, last, their number."""
    k, width = centers.shape
    # Of |x - c|^2 only c.c / 2 - x.c differs between centres.
    slopes, offsets = centers.T.copy(), (centers**2).sum(axis=1) / 2

    def add_up(part: Iterator[bytes]) -> Iterator[np.ndarray]:
        total = np.zeros((k, width + 1))
        at_once = max(1, DISTANCES_AT_ONCE // k)
        for block in part:
            points = np.frombuffer(block).reshape(-1, width)
            for i in range(0, len(points), at_once):
                x = points[i : i + at_once]
                nearest = (x @ slopes - offsets).argmax(axis=1)
                held = (nearest == np.arange(k)[:, None]).astype(float)
                total[:, :width] += held @ x
                total[:, width] += held.sum(axis=1)
        yield total

    return sum(blocks.mapPartitions(add_up).collect(), np.zeros((k, width + 1)))


def random_vectors(blocks: DataFrame, k: int, seed: int) -> np.ndarray:
    """Up to ``k`` different vectors from the ``blocks``, as MLlib's random start draws them.

    The draw looks at no values, so MLlib gets each vector's block and place in it instead.
    """
    numbered = blocks.withColumn("block", F.monotonically_increasing_id())
    places = numbered.select("block", F.explode(F.sequence(F.lit(0), F.col("vectors").cast("int") - 1)).alias("place"))
    places = places.select(F.array(F.col("block").cast("double"), F.col("place").cast("double")).alias("features"))
    # This solver keeps no copy of the rows while it draws.
    drawn = KMeans(k=k, seed=seed, maxIter=0, initMode="random", solver="block").fit(places).clusterCenters()
    found = numbered.where(F.col("block").isin([int(block) for block, _ in drawn])).collect()
    points = {row.block: np.frombuffer(_doubles((row.points, row.kind))).reshape(row.vectors, -1) for row in found}
    return np.array(list(dict.fromkeys(tuple(points[int(block)][int(place)].tolist()) for block, place in drawn)))


def _undecided(centers: np.ndarray, reach: float) -> Callable[[tuple[bytes, str]], tuple[bytes, str]]:
    """Keeps a block's vectors that may get another centre while no centre moves further than ``reach``."""

    def keep(block: tuple[bytes, str]) -> tuple[bytes, str]:
        x = np.frombuffer(_doubles(block)).reshape(-1, centers.shape[1])
        kept, at_once = [np.zeros(0, bool)], max(1, DISTANCES_AT_ONCE // len(centers))
        for i in range(0, len(x), at_once):
            distance = np.sqrt(sum((x[i : i + at_once, j, None] - centers[:, j]) ** 2 for j in range(x.shape[1])))
            nearest, second = np.partition(distance, 1, axis=1)[:, :2].T
            kept.append(second - nearest <= 2 * reach)
        points = np.frombuffer(block[0], block[1]).reshape(x.shape)
        return points[np.concatenate(kept)].tobytes(), block[1]

    return keep


def _longest(moves: np.ndarray) -> float:
    return float(np.sqrt((moves**2).sum(axis=1)).max())


def _closest(centers: np.ndarray) -> float:
    """The distance between the two closest centres."""
    return min(np.sqrt(((centers[i + 1 :] - centers[i]) ** 2).sum(axis=1)).min() for i in range(len(centers) - 1))


def moved_centers(
    data: DataFrame, start: np.ndarray | Callable[[DataFrame], np.ndarray], max_iter: int, tol: float
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Moves each centre to the mean of its rows until none moves by more than ``tol``.

    ``data`` has ``features`` as vectors or arrays.  ``start`` holds the first
    centres or draws them from the blocks that the rows are packed into.
    Returns the centres, their numbers of rows and whether they came to rest
    within ``max_iter`` rounds.  A centre without rows stays where it is.

    Once the centres move little, most rows are too far from the border between
    two centres to change sides.  Their sums are then kept, and the rounds read
    only the other rows, until a centre has moved far enough to matter.
    """
    plain = isinstance(data.schema["features"].dataType, ArrayType)
    x = F.col("features") if plain else vector_to_array("features")
    stored = durable(data.select(x.alias("x")).mapInArrow(_points, "points binary, kind string, vectors bigint"))
    # Every round reads all blocks; as plain bytes they reach Python one by one. Moving them takes
    # longer than the sums, so they are kept narrow and widened in the task that adds them up.
    packed = stored.rdd.map(lambda row: (bytes(row.points), row.kind)).persist(StorageLevel.MEMORY_AND_DISK)
    undecided = None  # the rows that late rounds read
    try:
        centers = start(stored) if callable(start) else start
        sums = _sums(packed.map(_doubles), centers)
        stored.unpersist()
        for _ in range(max_iter):
            sizes = sums[:, -1:]
            means = np.where(sizes > 0, sums[:, :-1] * (1 / np.maximum(sizes, 1)), centers)
            step = _longest(means - centers)
            if step <= tol and (means == centers).all():
                return centers, sums[:, -1], True
            if undecided and _longest(means - anchor) > reach:
                undecided.unpersist()
                undecided = None
            elif not undecided and len(centers) > 1:
                # The margin also covers rounding errors in the distances.
                reach = max(STEPS_AHEAD * step, 1e-6 * np.abs(centers).max())
                if reach < BORDER_SHARE * _closest(centers):
                    anchor = centers
                    undecided = packed.map(_undecided(anchor, reach)).persist(StorageLevel.MEMORY_AND_DISK)
                    decided = sums - _sums(undecided.map(_doubles), anchor)
            centers = means
            sums = decided + _sums(undecided.map(_doubles), centers) if undecided else _sums(packed.map(_doubles), centers)
            if step <= tol:
                return centers, sums[:, -1], True
        return centers, sums[:, -1], False
    finally:
        for blocks in (stored, packed, undecided):
            if blocks:
                blocks.unpersist()


def fit_roles(
    rows: DataFrame,
    k: int = 3,
    seed: int = 1,
    max_iter: int = 100,
    tol: float = 0.0,
    scale: bool = False,
    names: list[str] | None = None,
) -> RoleClustering:
    """Fits k-means on ``rows.features`` and renames clusters by centre.

    ``scale`` divides each statistic by its sample standard deviation (no
    centring) before clustering.  ``names`` labels the renamed clusters;
    the default is the three role names for k = 3 and ``cluster_<n>``
    otherwise.
    """
    spark = rows.sparkSession
    scaler_model, factors, vectors = None, None, F.col("stats")
    if scale:
        scaler_model = StandardScaler(inputCol="features", outputCol="_scaled", withMean=False, withStd=True).fit(rows)
        # Like the scaler, a statistic that never varies counts for nothing.
        factors = [1 / v if v > 0 else 0.0 for v in map(float, scaler_model.std)]
        vectors = F.array(*[F.get("stats", F.lit(i)) * factor for i, factor in enumerate(factors)])
    # The fit reads only the vectors.
    data = rows.select("match_id", "ingested_at", "player_index", vectors.alias("features"))
    data = settled(data, "match_id", "ingested_at", "player_index").select("features")
    found, sizes, converged = moved_centers(data, partial(random_vectors, k=k, seed=seed), max_iter, tol)
    # Rename by ascending gold per minute, ties by the other coordinates in order.
    order = sorted(range(len(found)), key=lambda i: (found[i, GPM], found[i].tolist()))
    centers, sizes = found[order].tolist(), sizes[order].astype(int).tolist()
    if names is None:
        names = list(ROLE_NAMES) if k == len(ROLE_NAMES) else [f"cluster_{n}" for n in range(k)]
    # Assignment is a deterministic function of the centres, so the assigned
    # rows are recomputed from the source on use instead of being cached.
    scored = scaler_model.transform(rows).drop("features").withColumnRenamed("_scaled", "features") if scale else rows
    assigned = scored.withColumn("cluster", nearest_center(F.col("stats"), centers, factors))
    center_rows = []
    for i, center in enumerate(centers):
        center_rows.append((names[i], i, sizes[i], *center))
    schema = "predicted_role string, cluster int, size bigint, " + ", ".join(f"{s} double" for s in ROLE_STATS)
    centers_df = spark.createDataFrame(center_rows, schema)
    return RoleClustering(KMeansModel(centers), assigned, centers_df, sum(sizes), names, scaler_model, converged)


def role_column(clustering: RoleClustering):
    return F.get(F.array(*[F.lit(n) for n in clustering.names]), F.col("cluster"))


def role_shares(clustering: RoleClustering, heroes: DataFrame, by_name: bool = True) -> DataFrame:
    """Per catalogue hero and cluster: the share of the hero's clustered rows.

    ``percentage`` is rounded half up, separately per cluster, so a hero's
    shares need not sum to 100.  Sorted by hero name, then role.
    """
    per = clustering.assigned.groupBy("hero_id", "cluster").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("hero_id").agg(F.sum("n").alias("total"))
    joined = per.join(totals, "hero_id")
    named = join_names(joined, heroes, "hero_id")
    pct = rounded_percentage("n", "total").alias("percentage")
    if by_name:
        out = named.select("hero_id", "localized_name", role_column(clustering).alias("predicted_role"), pct)
        return out.orderBy("localized_name", "predicted_role", "hero_id")
    out = named.select("hero_id", "localized_name", F.col("cluster").cast("int").alias("cluster"), pct)
    return out.orderBy("localized_name", "cluster", "hero_id")


def role_assignments(clustering: RoleClustering) -> DataFrame:
    """Each clustered player row with its role name."""
    return clustering.assigned.select(
        "match_id",
        "ingested_at",
        "player_index",
        "hero_id",
        role_column(clustering).alias("predicted_role"),
    )
