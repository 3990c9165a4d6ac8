"""Skill ratings of accounts, carried from week to week (Glicko-1)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftscope.operators.heroes import PRIVATE_ACCOUNT_ID
from draftscope.operators.matches import latest_by_key, with_player_fields
from draftscope.session import checkpoint_root, new_work_dir

START_RATING, START_DEVIATION = 1500.0, 350.0
Q = math.log(10) / 400
# The first of January 1970 was a Thursday; weeks begin on Mondays.
DAY, WEEK, MONDAY = 86_400, 7 * 86_400, 3


def rated_players(matches: DataFrame) -> DataFrame:
    """``week``, ``match_id``, ``account_id``, ``radiant`` and ``won`` of every player of a decided match.

    Private and unknown accounts and players without a slot are left out, and
    then matches with players on one side only.
    """
    slim = with_player_fields(matches, "account_id", "player_slot")
    latest = latest_by_key(slim, "match_id", F.col("ingested_at"), ["start_time", "radiant_win", "players"])
    players = F.filter(
        "players", lambda p: p["player_slot"].isNotNull() & p["account_id"].isNotNull() & (p["account_id"] != PRIVATE_ACCOUNT_ID)
    )
    both_sides = F.exists("players", lambda p: p["player_slot"] < 128) & F.exists("players", lambda p: p["player_slot"] >= 128)
    week = F.floor((F.col("start_time") + MONDAY * DAY) / WEEK).cast("int")
    return (
        latest.where("radiant_win is not null").withColumn("players", players).where(both_sides)
        .select("match_id", week.alias("week"), "radiant_win", F.inline("players"))
        .select(
            "week", "match_id", "account_id", (F.col("player_slot") < 128).alias("radiant"),
            (F.col("radiant_win") == (F.col("player_slot") < 128)).cast("int").alias("won"),
        )
    )


def after_week(ratings: DataFrame, played: DataFrame) -> DataFrame:
    """``ratings`` after the matches of one week, whose players met the ratings of the week before."""
    rated = played.join(ratings.select("account_id", "rating", "deviation"), "account_id", "left").na.fill(
        {"rating": START_RATING, "deviation": START_DEVIATION}
    )
    sides = rated.groupBy("match_id", "radiant").agg(F.avg("rating").alias("R"), F.avg("deviation").alias("D"))
    met = rated.join(sides.withColumn("radiant", ~F.col("radiant")), ["match_id", "radiant"])
    g = 1 / F.sqrt(1 + 3 * F.pow(Q * F.col("D") / math.pi, 2))
    expected = 1 / (1 + F.pow(F.lit(10.0), -F.col("g") * (F.col("rating") - F.col("R")) / 400))
    sums = (
        met.withColumn("g", g).withColumn("e", expected).groupBy("account_id").agg(
            F.first("rating").alias("r"), F.first("deviation").alias("d"),
            F.sum(Q * Q * F.col("g") * F.col("g") * F.col("e") * (1 - F.col("e"))).alias("information"),
            F.sum(F.col("g") * (F.col("won") - F.col("e"))).alias("surprise"),
            F.count("*").alias("new_games"), F.sum("won").alias("new_wins"),
        )
    )
    v = 1 / F.pow("d", F.lit(2)) + F.col("information")
    new = sums.select("account_id", (F.col("r") + Q / v * F.col("surprise")).alias("r"), (1 / F.sqrt(v)).alias("d"), "new_games", "new_wins")
    return ratings.join(new, "account_id", "full").select(
        "account_id", F.coalesce("r", "rating").alias("rating"), F.coalesce("d", "deviation").alias("deviation"),
        *[(F.coalesce(n, F.lit(0)) + F.coalesce(f"new_{n}", F.lit(0))).cast("bigint").alias(n) for n in ("games", "wins")],
    )


def account_ratings(matches: DataFrame) -> DataFrame:
    """``account_id``, ``rating``, ``deviation``, ``games`` and ``wins`` after the last week.

    The weeks are rated one after the other, as each needs the ratings of the
    one before; all accounts of a week are rated at once.  Players lie in one
    folder for each week, so every week is read once.
    """
    spark = matches.sparkSession
    checkpoint_root(spark)  # names the shared folder before the first checkpoint
    path = new_work_dir(spark, "rated-players")
    rated_players(matches).hint("rebalance", "week").write.partitionBy("week").parquet(path)
    columns = "week int, match_id bigint, account_id bigint, radiant boolean, won int"
    played = spark.read.schema(columns).parquet(path)
    ratings = spark.createDataFrame([], "account_id bigint, rating double, deviation double, games bigint, wins bigint")
    for row in played.select("week").distinct().orderBy("week").collect():
        ratings = after_week(ratings, played.where(F.col("week") == row.week)).checkpoint()
    return ratings
