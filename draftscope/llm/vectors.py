"""What the vector operators share: usable vectors, reference points, blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Leaves out null ids, null, empty and all-zero vectors and those with null
    or non-finite components.  Rows that share an id are one vector, the
    smallest of them.
    """
    x = F.col("embedding")
    fine = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists(x, lambda v: v != 0)
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & x.isNotNull() & fine
    )
    return kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def by_length(vectors: DataFrame) -> dict[int, DataFrame]:
    """The vectors of each length; only those of equal length can be compared.

    For tables from a few models, each with a length of its own.
    """
    lengths = sorted(r.n for r in vectors.select(F.size("embedding").alias("n")).distinct().collect())
    return {n: vectors if len(lengths) == 1 else vectors.where(F.size("embedding") == n) for n in lengths}


def matrix(column: pd.Series) -> np.ndarray:
    """A column of arrays as rows of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def directions(rows: np.ndarray) -> np.ndarray:
    """The rows, none of them zero, scaled to length one."""
    return rows / np.linalg.norm(rows, axis=1, keepdims=True) if len(rows) else rows


def sample(vectors: DataFrame, size: int) -> np.ndarray:
    """At most ``size`` vectors, those with the smallest hashed ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).select("embedding").toPandas()
    return matrix(rows["embedding"])


def blocks(count: Column, size: int) -> Column:
    """How many blocks of about ``size`` rows ``count`` rows fill."""
    return F.greatest(F.lit(1), F.ceil(count / size)).cast("int")
