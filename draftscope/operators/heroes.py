"""Hero-level aggregations over player rows.

Each operator aggregates first (partial aggregation runs map-side, so a
hero in half of all matches costs one partial row per task) and attaches
catalogue names afterwards, when both join sides are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftscope.functions.expressions import pick_share
from draftscope.operators.catalog import drop_listed, join_names, keep_listed
from draftscope.operators.players import decided_players, unnest_players

# Private profiles carry this account id instead of a real one.
PRIVATE_ACCOUNT_ID = 4294967295


def pick_counts(players: DataFrame) -> DataFrame:
    """``(hero_id, picks)`` per hero id, null ids as their own group."""
    return players.groupBy("hero_id").agg(F.count(F.lit(1)).alias("picks"))


def with_pick_share(counts: DataFrame) -> DataFrame:
    """Adds ``percent`` of all picks.

    The total is a window sum over the per-hero counts, which hold one row
    per distinct hero id; the player rows are scanned once and only that
    small aggregate meets in one partition.
    """
    total = F.sum("picks").over(Window.partitionBy())
    return counts.withColumn("percent", pick_share("picks", total))


def hero_pick_counts(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Picks and pick share of every hero id seen, catalogued or not."""
    players = unnest_players(matches, ["hero_id"])
    counts = with_pick_share(pick_counts(players))
    return join_names(counts, heroes, "hero_id", how="left").select(
        "hero_id", "localized_name", "picks", "percent"
    )


def top_heroes(matches: DataFrame, heroes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` catalogue heroes with most picks, by share of all picks.

    The denominator counts every player row, unknown and null heroes
    included.  Ties go to the lower hero id.
    """
    players = unnest_players(matches, ["hero_id"])
    counts = with_pick_share(pick_counts(players))
    named = join_names(counts, heroes, "hero_id")
    return (
        named.orderBy(F.desc("picks"), F.asc("hero_id"))
        .limit(n)
        .select("hero_id", "localized_name", "percent")
    )


def hero_win_rates(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Picks, wins and win rate of each catalogue hero with decided rows."""
    players = decided_players(unnest_players(matches, ["hero_id", "player_slot"], ("match_id", "radiant_win")))
    agg = players.groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("picks"),
        F.sum(F.col("won").cast("bigint")).alias("wins"),
    )
    named = join_names(agg, heroes, "hero_id")
    return named.select(
        "hero_id", "localized_name", "picks", "wins", (F.col("wins") / F.col("picks")).alias("win_rate")
    )


PROFILE_STATS = ["kills", "deaths", "assists", "last_hits", "gold_per_min", "xp_per_min"]


def hero_stat_profiles(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Mean per-match statistics of each catalogue hero, winners and losers alike."""
    players = unnest_players(matches, ["hero_id"] + PROFILE_STATS)
    agg = players.groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(s).alias(f"avg_{s}") for s in PROFILE_STATS],
    )
    named = join_names(agg, heroes, "hero_id")
    return named.select("hero_id", "localized_name", "rows", *[f"avg_{s}" for s in PROFILE_STATS])


def hero_gpm_quantiles(
    matches: DataFrame, heroes: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of gold per minute per hero.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    one partial aggregation and one small shuffle; relative rank error is
    ``1 / accuracy``.
    """
    players = unnest_players(matches, ["hero_id", "gold_per_min"]).where(F.col("gold_per_min").isNotNull())
    listed = keep_listed(players, heroes, "hero_id")
    agg = listed.groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("gold_per_min", [0.5, 0.9], accuracy).alias("q"),
    )
    named = join_names(agg, heroes, "hero_id")
    return named.select(
        "hero_id",
        "localized_name",
        "rows",
        F.col("q")[0].cast("int").alias("gpm_p50"),
        F.col("q")[1].cast("int").alias("gpm_p90"),
    )


def hero_distinct_players(matches: DataFrame, heroes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact picks and HyperLogLog++ estimate of distinct public accounts per hero."""
    players = unnest_players(matches, ["hero_id", "account_id"]).where(
        F.col("account_id").isNotNull() & (F.col("account_id") != F.lit(PRIVATE_ACCOUNT_ID))
    )
    listed = keep_listed(players, heroes, "hero_id")
    agg = listed.groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("picks"),
        F.approx_count_distinct("account_id", rsd).cast("double").alias("players_estimate"),
    )
    named = join_names(agg, heroes, "hero_id")
    return named.select("hero_id", "localized_name", "picks", "players_estimate")


def unknown_hero_picks(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Picks of hero ids that are null or missing from the catalogue."""
    players = unnest_players(matches, ["hero_id"], ("match_id", "start_time"))
    unknown = drop_listed(players, heroes, "hero_id")
    return unknown.groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("picks"),
        F.countDistinct("match_id").alias("matches"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def hero_vs_hero(matches: DataFrame) -> DataFrame:
    """Games and wins of every ordered pair of heroes met on opposite sides.

    Rows of a repeated match pool by ``match_id``.  Each match is first
    reduced to its distinct (side, hero) set, so a group's size is bounded
    by the hero catalogue rather than by the number of copies; the pairs of
    a match are then built from the two sides' sets, each ordered pair once.
    """
    players = unnest_players(matches, ["hero_id", "player_slot"], ("match_id", "radiant_win")).where(
        F.col("radiant_win").isNotNull() & F.col("hero_id").isNotNull() & F.col("player_slot").isNotNull()
    )
    per_match = players.groupBy("match_id").agg(
        F.collect_set(F.struct((F.col("player_slot") < 128).alias("radiant"), F.col("hero_id").alias("hero"))).alias(
            "sides"
        ),
        F.bool_or("radiant_win").alias("radiant_won"),
        F.bool_or(~F.col("radiant_win")).alias("dire_won"),
    )
    radiant = F.array_distinct(F.transform(F.filter("sides", lambda s: s["radiant"]), lambda s: s["hero"]))
    dire = F.array_distinct(F.transform(F.filter("sides", lambda s: ~s["radiant"]), lambda s: s["hero"]))
    staged = per_match.select("match_id", radiant.alias("r"), dire.alias("d"), "radiant_won", "dire_won")

    # Radiant hero a against Dire hero b.  If a also sits on Dire and b on
    # Radiant, the same ordered pair met the other way round too, so a win
    # by either orientation counts.
    forward = F.flatten(
        F.transform(
            "r",
            lambda a: F.transform(
                F.filter("d", lambda b: b != a),
                lambda b: F.struct(
                    a.alias("hero_id"),
                    b.alias("opponent_id"),
                    (
                        F.col("radiant_won")
                        | (F.array_contains("d", a) & F.array_contains("r", b) & F.col("dire_won"))
                    ).alias("won"),
                ),
            ),
        )
    )
    # Dire hero a against Radiant hero b, unless already paired above.
    backward = F.flatten(
        F.transform(
            "d",
            lambda a: F.transform(
                F.filter("r", lambda b: (b != a) & ~(F.array_contains("r", a) & F.array_contains("d", b))),
                lambda b: F.struct(a.alias("hero_id"), b.alias("opponent_id"), F.col("dire_won").alias("won")),
            ),
        )
    )
    pairs = staged.select(F.inline(F.concat(forward, backward)))
    return pairs.groupBy("hero_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("won").cast("bigint")).alias("wins"),
    )


def hero_synergy(matches: DataFrame) -> DataFrame:
    """Games and wins of every unordered pair of heroes on the same side.

    As in :func:`hero_vs_hero`, rows of a repeated match pool by
    ``match_id`` into distinct (side, hero) sets first.  A pair counts once
    per match; it wins when a side holding both heroes won.
    """
    players = unnest_players(matches, ["hero_id", "player_slot"], ("match_id", "radiant_win")).where(
        F.col("radiant_win").isNotNull() & F.col("hero_id").isNotNull() & F.col("player_slot").isNotNull()
    )
    per_match = players.groupBy("match_id").agg(
        F.collect_set(F.struct((F.col("player_slot") < 128).alias("radiant"), F.col("hero_id").alias("hero"))).alias(
            "sides"
        ),
        F.bool_or("radiant_win").alias("radiant_won"),
        F.bool_or(~F.col("radiant_win")).alias("dire_won"),
    )
    radiant = F.array_sort(F.transform(F.filter("sides", lambda s: s["radiant"]), lambda s: s["hero"]))
    dire = F.array_sort(F.transform(F.filter("sides", lambda s: ~s["radiant"]), lambda s: s["hero"]))
    staged = per_match.select("match_id", radiant.alias("r"), dire.alias("d"), "radiant_won", "dire_won")

    def pairs(team: str, other: str, won: str, other_won: str, skip_shared: bool):
        def partners(a):
            keep = lambda b: (b > a) & ~(F.array_contains(other, a) & F.array_contains(other, b)) if skip_shared else b > a
            return F.transform(
                F.filter(team, keep),
                lambda b: F.struct(
                    a.alias("hero_id"),
                    b.alias("partner_id"),
                    (F.col(won) | (F.array_contains(other, a) & F.array_contains(other, b) & F.col(other_won))).alias("won"),
                ),
            )

        return F.flatten(F.transform(team, partners))

    # Pairs on Radiant, then pairs on Dire not already met on Radiant.
    both = F.concat(pairs("r", "d", "radiant_won", "dire_won", False), pairs("d", "r", "dire_won", "radiant_won", True))
    met = staged.select(F.inline(both))
    agg = met.groupBy("hero_id", "partner_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("won").cast("bigint")).alias("wins"),
    )
    return agg.withColumn("win_rate", F.col("wins") / F.col("games"))


SECONDS_PER_DAY = 86400


def daily_picks(matches: DataFrame) -> DataFrame:
    """Picks per UTC start day and hero id, with the hero's share of that day's picks."""
    players = unnest_players(matches, ["hero_id"], ("start_time",))
    day = F.date_from_unix_date(F.floor(F.col("start_time") / F.lit(SECONDS_PER_DAY)).cast("int"))
    counts = players.groupBy(day.alias("day"), "hero_id").agg(F.count(F.lit(1)).alias("picks"))
    # One row per hero id seen that day meets in each day's window.
    total = F.sum("picks").over(Window.partitionBy("day"))
    return counts.withColumn("day_share", pick_share("picks", total))


def account_hero_pool(matches: DataFrame) -> DataFrame:
    """Games and wins per public account and hero over decided player rows.

    Private profiles (and null accounts) are left out.  The grouping key is
    the pair, so a prolific account spreads over as many groups as heroes
    it played, and partial aggregation combines its rows before the shuffle.
    """
    players = decided_players(
        unnest_players(matches, ["account_id", "hero_id", "player_slot"], ("match_id", "radiant_win"))
    ).where(F.col("account_id").isNotNull() & (F.col("account_id") != F.lit(PRIVATE_ACCOUNT_ID)))
    return players.groupBy("account_id", "hero_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("won").cast("bigint")).alias("wins"),
    )
