"""Item-level aggregations over the six inventory slots of player rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftscope.operators.catalog import join_names
from draftscope.operators.players import decided_players, unnest_players
from draftscope.schemas import ITEM_SLOTS
from draftscope.session import checkpoint_root

EMPTY_SLOT = 0


def slot_array() -> Column:
    """The six item slots of a player row as an array, nulls kept."""
    return F.array(*[F.col(s) for s in ITEM_SLOTS])


def slot_counts(slots: Column) -> Column:
    """``array<struct<item_id, n>>``: each distinct non-null id and its slot count."""
    present = F.filter(slots, lambda x: x.isNotNull())
    return F.transform(
        F.array_distinct(present),
        lambda i: F.struct(i.alias("item_id"), F.size(F.filter(present, lambda x: x == i)).alias("n")),
    )


def item_usage(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Slot occurrences and holding players per item id, empty slots included."""
    players = unnest_players(matches, ITEM_SLOTS)
    held = players.select(F.inline(slot_counts(slot_array())))
    agg = held.groupBy("item_id").agg(
        F.sum("n").cast("bigint").alias("slots"),
        F.count(F.lit(1)).alias("players"),
    )
    return join_names(agg, items, "item_id", how="left").select("item_id", "localized_name", "slots", "players")


def item_win_rates(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Holders, wins and win rate of each catalogue item on decided player rows."""
    players = decided_players(
        unnest_players(matches, ["player_slot"] + ITEM_SLOTS, ("match_id", "radiant_win"))
    )
    held = players.select("won", F.inline(slot_counts(slot_array()))).where(F.col("item_id") != EMPTY_SLOT)
    agg = held.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("holders"),
        F.sum(F.col("won").cast("bigint")).alias("wins"),
    )
    named = join_names(agg, items, "item_id", columns=("localized_name", "cost"))
    return named.select(
        "item_id",
        "localized_name",
        "cost",
        "holders",
        "wins",
        (F.col("wins") / F.col("holders")).alias("win_rate"),
    )


def item_sets(matches: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of two or more items that at least ``min_share`` of all players hold together.

    Sets are pruned by support: only items, then only pairs of items that
    reach the share by themselves can be part of a larger set that does.  With
    six slots a player, at most ``6 / min_share`` items and ``15 / min_share``
    pairs do, so both lists are small whatever the number of players.

    Players who hold the same items are counted together before their sets
    are spelled out.
    """
    checkpoint_root(matches.sparkSession)  # names the shared folder before the first checkpoint
    players = decided_players(unnest_players(matches, ["player_slot"] + ITEM_SLOTS, ("match_id", "radiant_win")))
    held = F.array_sort(F.array_distinct(F.filter(slot_array(), lambda i: i.isNotNull() & (i != EMPTY_SLOT))))
    totals = (F.sum("holders").alias("holders"), F.sum("wins").alias("wins"))
    baskets = (
        players.select(held.alias("basket"), F.lit(1).alias("holders"), F.col("won").cast("bigint").alias("wins"))
        .groupBy("basket").agg(*totals).checkpoint()
    )
    everyone = baskets.agg(F.sum("holders")).first()[0] or 0
    # A share is compared as a quotient, as it is returned.
    often = F.col("holders") / F.lit(everyone) >= min_share

    single = baskets.select(F.explode("basket").alias("item"), "holders").groupBy("item").agg(F.sum("holders").alias("holders"))
    frequent = sorted((r.item, r.holders) for r in single.where(often).collect())
    ids = F.array(*[F.lit(i).cast("bigint") for i, _ in frequent]).cast("array<bigint>")
    shares = F.array(*[F.lit(n / everyone) for _, n in frequent]).cast("array<double>")
    # From here on an item is its place in the list of frequent ones.
    known = F.filter(F.transform("basket", lambda i: F.array_position(ids, i).cast("int")), lambda place: place > 0)
    reduced = baskets.select(known.alias("basket"), "holders", "wins").where(F.size("basket") > 1).groupBy("basket").agg(*totals)

    def pairs(places: Column) -> Column:
        codes = F.transform(places, lambda a: F.transform(F.filter(places, lambda b: b > a), lambda b: a * len(frequent) + b))
        return F.flatten(codes)

    counted = reduced.select(F.explode(pairs(F.col("basket"))).alias("pair"), "holders").groupBy("pair").agg(F.sum("holders").alias("holders"))
    together = [r.pair for r in counted.where(often).select("pair").collect()]

    # Items without a frequent partner in their basket are in no set; most baskets shrink and coincide.
    def paired(place: Column) -> Column:
        return F.exists("basket", lambda b: (F.least(place, b) * len(frequent) + F.greatest(place, b)).isin(together) & (place != b))

    reduced = (
        reduced.select(F.filter("basket", paired).alias("basket"), "holders", "wins").where(F.size("basket") > 1)
        .groupBy("basket").agg(*totals)
    )

    # Each number spells out one subset: bit i says whether it has the item at i.
    chosen = F.expr("filter(basket, (place, i) -> getbit(subset, i) = 1)")
    subsets = (
        reduced.select("*", F.explode(F.expr("sequence(3L, shiftleft(1L, size(basket)) - 1)")).alias("subset"))
        .select(chosen.alias("places"), "holders", "wins")
        .where((F.size("places") > 1) & F.forall(pairs(F.col("places")), lambda pair: pair.isin(together)))
        .groupBy("places").agg(*totals).where(often)
    )
    support = F.col("holders") / F.lit(everyone)
    expected = F.aggregate("places", F.lit(1.0), lambda product, place: product * F.get(shares, place - 1))
    return subsets.select(
        F.transform("places", lambda place: F.get(ids, place - 1)).alias("items"), "holders", support.alias("support"),
        (support / expected).alias("lift"), "wins", (F.col("wins") / F.col("holders")).alias("win_rate"),
    )
