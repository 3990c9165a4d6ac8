"""Teams: hero lists per match and side or outcome, pairings and the split.

Rows of a repeated ``match_id`` pool into one team.  To keep a hot match
(one stored many times) from landing whole in one task, every team is
built in two aggregations: first a count per ``(match_id, team, hero_id)``,
combined map-side before the shuffle, then one list per team of at most one
entry per distinct hero.  A team list is then expanded from those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftscope.functions.expressions import match_bucket
from draftscope.operators.players import decided_players, unnest_players


def _expand(entries: Column) -> Column:
    """Sorted hero list, duplicates kept, from ``array<struct<hero_id, n>>``.

    Entries with a null hero stand for rows without a hero and add nothing.
    """
    known = F.filter(entries, lambda e: e["hero_id"].isNotNull())
    ordered = F.array_sort(known)
    return F.flatten(F.transform(ordered, lambda e: F.array_repeat(e["hero_id"], e["n"].cast("int"))))


def _hero_counts(players: DataFrame, team: str) -> DataFrame:
    return players.groupBy("match_id", team, "hero_id").agg(F.count(F.lit(1)).alias("n"))


def decided_hero_rows(matches: DataFrame) -> DataFrame:
    """Decided player rows: ``match_id``, ``label`` (1.0 winning side) and ``hero_id``."""
    players = unnest_players(matches, ["hero_id", "player_slot"], ("match_id", "radiant_win"))
    return decided_players(players).select("match_id", "label", "hero_id")


def hero_counts_by_outcome(matches: DataFrame) -> DataFrame:
    """``(match_id, label, hero_id, n)`` over decided rows, null heroes kept."""
    return _hero_counts(decided_hero_rows(matches), "label")


def teams_by_outcome(matches: DataFrame) -> DataFrame:
    """Winning (1.0) and losing (0.0) team of each match as sorted hero lists."""
    counts = hero_counts_by_outcome(matches)
    return counts.groupBy("match_id", "label").agg(
        _expand(F.collect_list(F.struct("hero_id", "n"))).alias("herolist")
    )


def teams_by_side(matches: DataFrame) -> DataFrame:
    """Radiant and Dire hero lists of each match, whatever the outcome."""
    players = unnest_players(matches, ["hero_id", "player_slot"]).where(F.col("player_slot").isNotNull())
    sided = players.withColumn("side", F.when(F.col("player_slot") < 128, "radiant").otherwise("dire"))
    counts = _hero_counts(sided, "side")
    return counts.groupBy("match_id", "side").agg(
        _expand(F.collect_list(F.struct("hero_id", "n"))).alias("heroes")
    )


def pair_counts(counts: DataFrame) -> DataFrame:
    """Per match, the winners' and losers' ``(hero_id, n)`` entries side by side."""
    return counts.groupBy("match_id").agg(
        F.collect_list(F.when(F.col("label") == 1.0, F.struct("hero_id", "n"))).alias("_w"),
        F.collect_list(F.when(F.col("label") == 0.0, F.struct("hero_id", "n"))).alias("_l"),
    )


def team_matchups(matches: DataFrame) -> DataFrame:
    """Winning and losing team of every decided match with players on both."""
    paired = pair_counts(hero_counts_by_outcome(matches))
    out = paired.select("match_id", _expand("_w").alias("winner_team"), _expand("_l").alias("loser_team"))
    return out.where((F.size("winner_team") > 0) & (F.size("loser_team") > 0))


def match_split(matches: DataFrame, seed: int = 1234, train_percent: int = 70) -> DataFrame:
    """Seeded, repeatable train/test side of every distinct match."""
    ids = matches.select("match_id").distinct()
    bucket = match_bucket("match_id", seed)
    return ids.select("match_id", bucket.alias("bucket")).withColumn(
        "in_train", F.col("bucket") < F.lit(train_percent)
    )


def in_train(match_id: str | Column = "match_id", seed: int = 1234, train_percent: int = 70) -> Column:
    """True when a match falls on the training side of the split."""
    return match_bucket(match_id, seed) < F.lit(train_percent)


def pair_teams_per_row(matches: DataFrame) -> DataFrame:
    """Winning and losing team of each decided row, without a shuffle.

    For tables that already hold one row per match (for example the output
    of :func:`draftscope.operators.matches.current_matches`): both teams are
    filtered out of the nested players list of the row itself.  Rows with
    players on one side only are dropped.  A match stored twice would give
    two rows here, so use :func:`team_matchups` when copies may remain.
    """
    slim = matches.where(F.col("radiant_win").isNotNull()).select(
        "match_id",
        "radiant_win",
        F.arrays_zip(F.col("players.hero_id").alias("hero_id"), F.col("players.player_slot").alias("player_slot")).alias("p"),
    )

    def team(won: bool) -> Column:
        side = F.filter(
            "p",
            lambda x: x["player_slot"].isNotNull()
            & x["hero_id"].isNotNull()
            & ((F.col("radiant_win") == (x["player_slot"] < 128)) == F.lit(won)),
        )
        return F.array_sort(F.transform(side, lambda x: x["hero_id"]))

    out = slim.select("match_id", team(True).alias("winner_team"), team(False).alias("loser_team"))
    return out.where((F.size("winner_team") > 0) & (F.size("loser_team") > 0))
