"""Labelled examples for the models: team vectors, matchups, items, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftscope.functions.expressions import all_not_null, stat_array
from draftscope.functions.vectors import counts_at_positions, shift
from draftscope.operators.catalog import Positions
from draftscope.operators.items import EMPTY_SLOT, slot_array, slot_counts
from draftscope.operators.players import decided_players, unnest_players
from draftscope.operators.teams import hero_counts_by_outcome, pair_counts
from draftscope.schemas import ITEM_SLOTS, ROLE_STATS
from draftscope.session import spread


def _positioned(entries, positions: Positions):
    """``array<struct<hero_id, n>>`` to ``array<struct<pos, n>>``."""
    return F.transform(entries, lambda e: F.struct(positions.of(e["hero_id"]).alias("pos"), e["n"].alias("n")))


def team_vectors(matches: DataFrame, heroes: DataFrame) -> tuple[DataFrame, int]:
    """Each match's winning and losing team as counts over catalogue positions.

    Returns the examples and the vector size H.
    """
    positions = Positions(heroes)
    counts = hero_counts_by_outcome(matches).withColumn("pos", positions.of("hero_id"))
    grouped = counts.groupBy("match_id", "label").agg(F.collect_list(F.struct("pos", "n")).alias("_e"))
    indices, values = counts_at_positions(F.col("_e"))
    out = grouped.select(
        "match_id", "label", F.lit(positions.size).alias("size"), indices.alias("indices"), values.alias("values")
    )
    return out, positions.size


def matchup_examples(matches: DataFrame, heroes: DataFrame, radiant_wins_only: bool = False) -> tuple[DataFrame, int]:
    """Two mirrored examples per paired match: winners first (1.0), losers first (0.0).

    Vectors have size 2H: the first team at its catalogue positions, the
    second at H + position.  With ``radiant_wins_only`` only matches rows
    that Radiant won take part.  Returns the examples and H.
    """
    positions = Positions(heroes)
    h = positions.size
    source = matches.where(F.col("radiant_win")) if radiant_wins_only else matches
    paired = pair_counts(hero_counts_by_outcome(source))
    has_w = F.exists("_w", lambda e: e["hero_id"].isNotNull())
    has_l = F.exists("_l", lambda e: e["hero_id"].isNotNull())
    paired = paired.where(has_w & has_l)
    wi, wv = counts_at_positions(_positioned(F.col("_w"), positions))
    li, lv = counts_at_positions(_positioned(F.col("_l"), positions))
    staged = paired.select("match_id", wi.alias("wi"), wv.alias("wv"), li.alias("li"), lv.alias("lv"))
    winner_first = F.struct(
        F.lit(1.0).alias("label"),
        F.concat("wi", shift(F.col("li"), h)).alias("indices"),
        F.concat("wv", "lv").alias("values"),
    )
    loser_first = F.struct(
        F.lit(0.0).alias("label"),
        F.concat("li", shift(F.col("wi"), h)).alias("indices"),
        F.concat("lv", "wv").alias("values"),
    )
    out = staged.select("match_id", F.inline(F.array(winner_first, loser_first))).select(
        "match_id", "label", F.lit(2 * h).alias("size"), "indices", "values"
    )
    return out, h


def item_vectors(matches: DataFrame, items: DataFrame) -> tuple[DataFrame, int]:
    """Each decided player row's six slots as counts over the item vocabulary.

    Position 0 is the empty slot (id 0), then catalogue ids ascending.
    Built row by row with array functions: no shuffle.  Returns the
    examples and the vector size I + 1.
    """
    positions = Positions(items, leading=[EMPTY_SLOT])
    # The per-row array work dominates, so a few-partition input is spread
    # over the cores first (a no-op for inputs with enough partitions).
    players = decided_players(
        unnest_players(spread(matches), ["player_slot"] + ITEM_SLOTS, ("match_id", "radiant_win"))
    )
    entries = F.transform(
        slot_counts(slot_array()), lambda e: F.struct(positions.of(e["item_id"]).alias("pos"), e["n"].alias("n"))
    )
    indices, values = counts_at_positions(entries)
    out = players.select(
        "match_id",
        "player_slot",
        "label",
        F.lit(positions.size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return out, positions.size


def stat_vectors(
    matches: DataFrame, extra_columns: tuple[str, ...] = (), index_column: str | None = None
) -> DataFrame:
    """Six-statistic feature arrays of player rows with all six non-null.

    ``extra_columns`` are match columns to carry; ``index_column`` names the
    player's 0-based position in its list when given.
    """
    players = unnest_players(
        matches,
        ["player_slot", "hero_id"] + ROLE_STATS,
        ("match_id",) + tuple(extra_columns),
        index_column=index_column,
    )
    kept = players.where(all_not_null(ROLE_STATS))
    carried = list(extra_columns) + ([index_column] if index_column else [])
    return kept.select("match_id", *carried, "player_slot", "hero_id", stat_array(ROLE_STATS).alias("features"))
