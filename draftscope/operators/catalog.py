"""Catalogue lookups: display names and vector positions.

Hero and item catalogues are small, fixed dimensions.  Names are attached
after aggregation, when both sides are small; vector positions come from
the sorted catalogue ids, which are collected once and inlined into the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftscope.session import sorted_ids


def join_names(
    df: DataFrame,
    catalog: DataFrame,
    key: str,
    columns: Sequence[str] = ("localized_name",),
    how: str = "inner",
) -> DataFrame:
    """Attaches catalogue ``columns`` to ``df`` on ``df[key] = catalog.id``.

    ``inner`` drops ids missing from the catalogue; ``left`` keeps them
    with null names.
    """
    dim = catalog.select(F.col("id").alias(key), *columns)
    return df.join(dim, on=key, how=how)


def keep_listed(df: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is a catalogue id (semi join)."""
    ids = catalog.select(F.col("id").alias(key))
    return df.join(ids, on=key, how="left_semi")


def drop_listed(df: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or not a catalogue id (anti join)."""
    ids = catalog.select(F.col("id").alias(key))
    return df.join(ids, on=key, how="left_anti")


# A catalogue whose ids span at most this many times their number is looked up by place.
MOST_GAPS = 16


class Positions:
    """0-based rank of each catalogue id among the ids ascending.

    ``leading`` ids (such as 0 for an empty item slot) come first, then the
    catalogue ids.  ``size`` is the vector length.
    """

    def __init__(self, catalog: DataFrame, leading: Sequence[int] = ()):
        ids = [i for i in sorted_ids(catalog) if i not in set(leading)]
        self.ids: list[int] = list(leading) + ids
        self.size: int = len(self.ids)
        self._first, self._last = min(self.ids, default=0), max(self.ids, default=-1)
        self._places = self._map = None
        if self._last - self._first < MOST_GAPS * self.size:
            # Each position at the place of its id, so that a lookup need not search.
            places = {i: pos for pos, i in enumerate(self.ids)}
            self._places = F.array(*[F.lit(places.get(i)).cast("int") for i in range(self._first, self._last + 1)])
        elif self.ids:
            self._map = F.create_map(*[F.lit(v) for pos, i in enumerate(self.ids) for v in (F.lit(i).cast("bigint"), pos)])

    def of(self, id_column: str | Column) -> Column:
        """Position of an id; null for unlisted or null ids."""
        c = F.col(id_column) if isinstance(id_column, str) else id_column
        if not self.ids:
            return F.lit(None).cast("int")
        c = c.cast("bigint")
        if self._map is not None:
            return F.when(c.isNotNull(), F.try_element_at(self._map, c))
        return F.when(c.between(self._first, self._last), F.get(self._places, (c - self._first).cast("int")))
