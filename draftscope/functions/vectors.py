"""Sparse count vectors as ``(size, indices, values)`` columns, and ML vectors.

Vectors are first built as plain columns: ``size`` (int), ``indices``
(ascending ``array<int>``) and ``values`` (``array<double>``).  This keeps
them readable, comparable in SQL and cheap to store.  For MLlib they are
turned into ``SparseVector`` columns by a ``CountVectorizerModel`` whose
vocabulary is the position numbers, so the conversion runs in the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def counts_at_positions(entries: Column) -> tuple[Column, Column]:
    """``(indices, values)`` from ``array<struct<pos, n>>`` with distinct positions.

    Entries with a null position (unlisted ids) are dropped; indices come
    out ascending.
    """
    kept = F.array_sort(F.filter(entries, lambda e: e["pos"].isNotNull()))
    indices = F.transform(kept, lambda e: e["pos"].cast("int"))
    values = F.transform(kept, lambda e: e["n"].cast("double"))
    return indices, values


def shift(indices: Column, offset: int) -> Column:
    return F.transform(indices, lambda i: i + F.lit(offset))


def dense_vector(values: str | Column) -> Column:
    """An ``array<double>`` as a dense ML vector."""
    return array_to_vector(F.col(values) if isinstance(values, str) else values)


def _tokens(indices: str, values: str) -> Column:
    """Each index repeated by its (whole) count, as strings."""
    return F.flatten(
        F.transform(
            F.arrays_zip(F.col(indices).alias("i"), F.col(values).alias("v")),
            lambda e: F.array_repeat(e["i"].cast("string"), e["v"].cast("int")),
        )
    )


def with_sparse_features(
    df: DataFrame,
    size: int,
    indices: str = "indices",
    values: str = "values",
    output: str = "features",
) -> DataFrame:
    """Adds ``output``, a ``SparseVector`` of length ``size`` holding the counts."""
    vocabulary = [str(i) for i in range(size)]
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_tokens", outputCol=output)
    staged = df.withColumn("_tokens", _tokens(indices, values))
    return model.transform(staged).drop("_tokens")
