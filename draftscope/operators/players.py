"""Player-level operators over landed match rows.

Matches keep their players as a nested ``array<struct>``.  Unnesting goes
through ``arrays_zip`` of only the player fields a job needs, so the
Parquet scan reads just those leaves of the nested column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftscope import schemas
from draftscope.functions.expressions import is_radiant, is_winner


def unnest_players(
    matches: DataFrame,
    player_fields: Sequence[str],
    match_columns: Sequence[str] = ("match_id",),
    index_column: str | None = None,
) -> DataFrame:
    """One row per element of ``players``, carrying ``match_columns``.

    A null or empty players list yields no rows.  ``index_column`` names the
    0-based position of the player in its list when given.  Only the listed
    player fields are read from storage.
    """
    fields = list(dict.fromkeys(player_fields))
    zipped = F.arrays_zip(*[F.col(f"players.{f}").alias(f) for f in fields])
    keep = [F.col(c) for c in match_columns]
    pos = index_column or "_player_index"
    out = matches.select(*keep, F.posexplode(zipped).alias(pos, "_p")).select(
        *match_columns, *([pos] if index_column else []), *[F.col(f"_p.{f}").alias(f) for f in fields]
    )
    return out


def with_side_and_result(players: DataFrame) -> DataFrame:
    """Adds ``is_radiant`` and ``is_winner`` (null when an input is null)."""
    return players.withColumns({"is_radiant": is_radiant(), "is_winner": is_winner()})


def decided_players(players: DataFrame) -> DataFrame:
    """Player rows with a known outcome and slot, with ``won`` and ``label``.

    ``won`` is true on the winning side; ``label`` is 1.0 there, else 0.0.
    """
    won = is_winner()
    return (
        players.where(F.col("radiant_win").isNotNull() & F.col("player_slot").isNotNull())
        .withColumn("won", won)
        .withColumn("label", F.col("won").cast("double"))
    )


def match_players(matches: DataFrame) -> DataFrame:
    """Flat player rows with match columns, side and result."""
    rows = unnest_players(
        matches,
        schemas.SEQUENCE_PLAYER_NAMES,
        match_columns=("match_id", "ingested_at", "start_time", "radiant_win"),
        index_column="player_index",
    )
    return with_side_and_result(rows)


def player_count(players: str | Column = "players") -> Column:
    """Elements of a players list; null when the list is null."""
    ids = hero_ids(players)
    return F.when(ids.isNotNull(), F.size(ids))


def hero_ids(players: str | Column = "players") -> Column:
    """Each player's hero id in list order, nulls kept; null for a null list."""
    return (F.col(players) if isinstance(players, str) else players)["hero_id"]


def side_counts(players: str | Column = "players") -> tuple[Column, Column]:
    """Radiant and Dire element counts of a players list; 0 and 0 when null.

    Elements with a null slot count on neither side.
    """
    slots = (F.col(players) if isinstance(players, str) else players)["player_slot"]
    radiant = F.coalesce(F.size(F.filter(slots, lambda slot: slot < 128)), F.lit(0))
    dire = F.coalesce(F.size(F.filter(slots, lambda slot: slot >= 128)), F.lit(0))
    return radiant, dire
