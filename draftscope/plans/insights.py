"""Reports that combine several tables: builds, timings, brackets, gaps and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftscope.functions.expressions import skill_level
from draftscope.operators import items as item_ops
from draftscope.operators.catalog import join_names
from draftscope.operators.matches import latest_by_key, with_player_fields
from draftscope.operators.players import decided_players, unnest_players
from draftscope.schemas import ITEM_SLOTS
from draftscope.sources import payloads as P
from draftscope.sources import tables

BUYER = ("match_id", "player_slot", "hero_id")


def _first_purchases(purchases: DataFrame) -> DataFrame:
    """The first time each buyer bought each item."""
    return purchases.where("time is not null").groupBy(*BUYER, "item_id").agg(F.min("time").alias("first_time"))


def _named(df: DataFrame, catalog: DataFrame, key: str, name: str, how: str = "left") -> DataFrame:
    return join_names(df, catalog.withColumnRenamed("localized_name", name), key, columns=(name,), how=how)


def item_build_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which items the players of each hero buy, in what order and how early."""
    first = _first_purchases(tables.read_table(spark, tables_dir, "item_purchases"))
    # A build holds one row per item of one player, so these groups stay small.
    placed = first.withColumn("position", F.rank().over(Window.partitionBy(*BUYER).orderBy("first_time")))
    by_item = placed.groupBy("hero_id", "item_id").agg(
        F.count("*").alias("builds"), F.avg("position").alias("avg_position"), F.avg("first_time").alias("avg_first_time")
    )
    builds = first.groupBy(*BUYER).agg(F.count("*")).groupBy("hero_id").agg(F.count("*").alias("all_builds"))
    out = by_item.join(builds, "hero_id")
    out = _named(_named(out, tables.heroes(spark, tables_dir), "hero_id", "hero_name"), tables.item_catalog(spark, tables_dir), "item_id", "item_name")
    return out.select(
        "hero_id", "hero_name", "item_id", "item_name", "builds", (F.col("builds") / F.col("all_builds")).alias("share"),
        "avg_position", "avg_first_time",
    )


ITEM_BUILD_ORDER_SQL = """
with f as (
  select match_id, player_slot, hero_id, item_id, min(time) as t from item_purchases
  where time is not null group by all),
p as (select *, rank() over (partition by match_id, player_slot, hero_id order by t) as pos from f),
b as (select hero_id, count(distinct (match_id, player_slot)) as n from f group by hero_id)
select p.hero_id, any_value(h.localized_name), p.item_id, any_value(i.localized_name), count(*),
       count(*) / any_value(b.n), avg(pos), avg(t)
from p join b using (hero_id) left join heroes h on h.id = p.hero_id left join item_catalog i on i.id = p.item_id
group by p.hero_id, p.item_id
"""


def item_timing_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a hero's chance to win depends on when the player first buys each item."""
    first = _first_purchases(tables.read_table(spark, tables_dir, "item_purchases"))
    outcome = latest_by_key(tables.matches(spark, tables_dir), "match_id", F.col("ingested_at"), ["radiant_win"])
    minute = (F.floor(F.col("first_time") / 300) * 5).cast("int")
    won = (F.col("radiant_win") == (F.col("player_slot") < 128)).cast("bigint")
    return (
        first.join(outcome.where("radiant_win is not null"), "match_id")
        .groupBy("hero_id", "item_id", minute.alias("from_minute"))
        .agg(F.count("*").alias("buyers"), F.sum(won).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("buyers"))
    )


ITEM_TIMING_WIN_RATES_SQL = """
with f as (
  select match_id, player_slot, hero_id, item_id, min(time) as t from item_purchases
  where time is not null group by all),
m as (select match_id, arg_max_null(radiant_win, ingested_at) as w from matches group by match_id)
select hero_id, item_id, (floor(t / 300) * 5)::int, count(*), count(*) filter (w = (player_slot < 128)),
       count(*) filter (w = (player_slot < 128)) / count(*)
from f join m using (match_id) where w is not null group by 1, 2, 3
"""


def hero_item_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each hero's side wins with and without each item."""
    rows = unnest_players(
        tables.matches(spark, tables_dir), ["player_slot", "hero_id", *ITEM_SLOTS], ("match_id", "radiant_win")
    )
    players = decided_players(rows).withColumn("won", F.col("won").cast("bigint"))
    held = players.select("hero_id", "won", F.inline(item_ops.slot_counts(item_ops.slot_array())))
    with_item = held.groupBy("hero_id", "item_id").agg(F.count("*").alias("holders"), F.sum("won").alias("wins"))
    every = players.groupBy("hero_id").agg(F.count("*").alias("all_rows"), F.sum("won").alias("all_wins"))
    out = _named(with_item.join(every, "hero_id"), tables.heroes(spark, tables_dir), "hero_id", "hero_name", "inner")
    out = _named(out, tables.item_catalog(spark, tables_dir), "item_id", "item_name", "inner")
    without = F.try_divide(F.col("all_wins") - F.col("wins"), F.col("all_rows") - F.col("holders"))
    return out.select(
        "hero_id", "hero_name", "item_id", "item_name", "holders", "wins", (F.col("wins") / F.col("holders")).alias("win_rate"),
        without.alias("win_rate_without"),
    )


HERO_ITEM_WIN_RATES_SQL = """
with p as (
  select row_number() over () as r, u.p as s, radiant_win = (u.p.player_slot < 128) as won
  from matches, unnest(players) as u(p) where radiant_win is not null and u.p.player_slot is not null),
held as (
  select distinct r, s.hero_id as hero_id, won,
         unnest([s.item_0, s.item_1, s.item_2, s.item_3, s.item_4, s.item_5]) as item_id from p),
e as (select s.hero_id as hero_id, count(*) as n, count(*) filter (won) as w from p group by 1),
c as (select hero_id, item_id, count(*) as n, count(*) filter (won) as w from held group by 1, 2)
select c.hero_id, h.localized_name, c.item_id, i.localized_name, c.n, c.w, c.w / c.n,
       case when e.n > c.n then (e.w - c.w) / (e.n - c.n) end
from c join e using (hero_id) join heroes h on h.id = c.hero_id join item_catalog i on i.id = c.item_id
"""


def hero_ability_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which abilities the players of each hero take at each level, and when."""
    slim = with_player_fields(tables.match_details(spark, tables_dir), "hero_id", "ability_upgrades")
    latest = latest_by_key(slim, "match_id", F.col("fetched_at"), ["players"])
    taken = (
        latest.select(F.inline("players")).select("hero_id", F.inline("ability_upgrades"))
        .where("ability is not null and level is not null")
        .groupBy("hero_id", "level", "ability").agg(F.count("*").alias("upgrades"), F.avg("time").alias("avg_time"))
    )
    at_level = F.sum("upgrades").over(Window.partitionBy("hero_id", "level"))
    out = join_names(taken.withColumn("share", F.col("upgrades") / at_level), tables.heroes(spark, tables_dir), "hero_id")
    return out.select("hero_id", "localized_name", "level", "ability", "upgrades", "share", "avg_time")


HERO_ABILITY_BUILDS_SQL = """
with d as (select match_id, arg_max(players, fetched_at) as players from match_details group by match_id),
p as (select unnest(players) as p from d),
u as (select p.hero_id as hero_id, unnest(p.ability_upgrades) as a from p),
c as (select hero_id, a.level as level, a.ability as ability, count(*) as n, avg(a.time) as t
      from u where a.ability is not null and a.level is not null group by 1, 2, 3)
select c.hero_id, h.localized_name, level, ability, n, n / sum(n) over (partition by c.hero_id, level), t
from c join heroes h on h.id = c.hero_id
"""


def landing_delay_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long match records take to land after the match's end, per server cluster."""
    landed = tables.matches(spark, tables_dir).select("match_id", "cluster", "start_time", "duration", "ingested_at")
    first = landed.groupBy("match_id").agg(
        F.min_by(F.struct("cluster", "start_time", "duration", "ingested_at"), "ingested_at").alias("m")
    ).select("m.*")
    delay = F.unix_micros("ingested_at") / 1e6 - (F.col("start_time") + F.col("duration"))
    return first.select("cluster", delay.alias("delay")).groupBy("cluster").agg(
        F.count("*").alias("matches"), F.percentile_approx("delay", 0.5, 10_000).alias("delay_p50"),
        F.percentile_approx("delay", 0.95, 10_000).alias("delay_p95"), F.max("delay").alias("max_delay"),
    )


def _history_listings(judged: DataFrame) -> DataFrame:
    """One row per match summary of every valid history page."""
    valid = judged.where((F.col("endpoint") == "history") & (F.col("verdict") == P.VALID))
    listed = valid.select(
        "payload_id", "fetched_at", P.request_skill().alias("skill"), F.explode("_parsed_history.result.matches").alias("m")
    )
    return listed.select(
        "payload_id", "fetched_at", "skill", *[F.col(f"m.{c}").cast("bigint").alias(c) for c in ("match_id", "match_seq_num")]
    )


def matches_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches that history pages mention but whose full record is stored nowhere."""
    payloads = tables.match_payloads(spark, tables_dir)
    pages = _history_listings(P.judge(payloads.where("endpoint = 'history'"), ("history",)))
    stored = [
        tables.matches(spark, tables_dir).where("players is not null"),
        tables.match_details(spark, tables_dir),
        P.ingest_sequence_pages(payloads)[0],
        P.ingest_match_details(payloads)[0],
    ]
    listed = (
        pages.groupBy("match_id", "payload_id")
        .agg(F.min("match_seq_num").alias("match_seq_num"), F.min("fetched_at").alias("fetched_at"))
        .groupBy("match_id").agg(
            F.min("match_seq_num").alias("match_seq_num"), F.count("*").alias("pages"),
            F.min("fetched_at").alias("first_listed"), F.max("fetched_at").alias("last_listed"),
        )
    )
    for table in stored:
        listed = listed.join(table.select("match_id"), "match_id", "left_anti")
    return listed


def hero_results_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks and wins of heroes in each skill bracket of the history pages."""
    payloads = tables.match_payloads(spark, tables_dir)
    pages = _history_listings(P.judge(payloads.where("endpoint = 'history'"), ("history",)))
    bracket = pages.select("skill", "match_id").distinct()
    slim = with_player_fields(tables.matches(spark, tables_dir), "hero_id", "player_slot")
    latest = latest_by_key(slim, "match_id", F.col("ingested_at"), ["radiant_win", "players"])
    players = latest.join(bracket, "match_id").select("skill", "radiant_win", F.inline("players"))
    won = (F.col("radiant_win") == (F.col("player_slot") < 128)).cast("bigint")
    counted = (
        players.where("radiant_win is not null and player_slot is not null")
        .groupBy("skill", "hero_id").agg(F.count("*").alias("picks"), F.sum(won).alias("wins"))
    )
    out = join_names(counted, tables.heroes(spark, tables_dir), "hero_id")
    return out.select(
        "skill", skill_level("skill").alias("skill_level"), "hero_id", "localized_name", "picks", "wins",
        (F.col("wins") / F.col("picks")).alias("win_rate"),
    )
