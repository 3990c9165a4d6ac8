"""Hero reports over the landed match table.

Each query takes a Spark session and the folder holding the tables.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftscope.operators import heroes as ops
from draftscope.sources import tables


def most_played_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten catalogue heroes by share of all picks."""
    return ops.top_heroes(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir), 10)


MOST_PLAYED_HEROES_SQL = """
with p as (select u.p.hero_id as hero_id from matches, unnest(players) as u(p)),
     c as (select hero_id, count(*) as picks from p group by hero_id),
     t as (select count(*) as total from p)
select c.hero_id, h.localized_name, 100.0 * c.picks / t.total as percent
from c join heroes h on h.id = c.hero_id, t
order by c.picks desc, c.hero_id
limit 10
"""


def hero_pick_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks and pick share of every hero id seen in matches."""
    return ops.hero_pick_counts(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))


HERO_PICK_COUNTS_SQL = """
with p as (select u.p.hero_id as hero_id from matches, unnest(players) as u(p)),
     c as (select hero_id, count(*) as picks from p group by hero_id),
     t as (select count(*) as total from p)
select c.hero_id, h.localized_name, c.picks, 100.0 * c.picks / t.total as percent
from c left join heroes h on h.id = c.hero_id, t
"""


def hero_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each catalogue hero's side wins."""
    return ops.hero_win_rates(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))


HERO_WIN_RATES_SQL = """
with p as (
  select u.p.hero_id as hero_id, (radiant_win = (u.p.player_slot < 128)) as won
  from matches, unnest(players) as u(p)
  where radiant_win is not null and u.p.player_slot is not null)
select p.hero_id, h.localized_name, count(*) as picks,
       sum(case when won then 1 else 0 end)::bigint as wins,
       sum(case when won then 1 else 0 end) / count(*) as win_rate
from p join heroes h on h.id = p.hero_id
group by p.hero_id, h.localized_name
"""


def hero_stat_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-match statistics of each catalogue hero."""
    return ops.hero_stat_profiles(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))


HERO_STAT_PROFILES_SQL = """
with p as (select u.p as s from matches, unnest(players) as u(p))
select s.hero_id, h.localized_name, count(*) as rows,
       avg(s.kills) as avg_kills, avg(s.deaths) as avg_deaths, avg(s.assists) as avg_assists,
       avg(s.last_hits) as avg_last_hits, avg(s.gold_per_min) as avg_gold_per_min,
       avg(s.xp_per_min) as avg_xp_per_min
from p join heroes h on h.id = s.hero_id
group by s.hero_id, h.localized_name
"""


def hero_vs_hero_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and wins of every ordered pair of opposing heroes."""
    return ops.hero_vs_hero(tables.matches(spark, tables_dir))


HERO_VS_HERO_RESULTS_SQL = """
with p as (
  select match_id, radiant_win, u.p.hero_id as hero, u.p.player_slot < 128 as radiant
  from matches, unnest(players) as u(p)
  where radiant_win is not null and u.p.hero_id is not null and u.p.player_slot is not null),
o as (select match_id, bool_or(radiant_win) as radiant_won, bool_or(not radiant_win) as dire_won
      from p group by match_id),
s as (select distinct match_id, hero, radiant from p),
pairs as (
  select a.match_id, a.hero as hero_id, b.hero as opponent_id,
         bool_or(case when a.radiant then o.radiant_won else o.dire_won end) as won
  from s a join s b on a.match_id = b.match_id and a.radiant <> b.radiant and a.hero <> b.hero
  join o on o.match_id = a.match_id
  group by a.match_id, a.hero, b.hero)
select hero_id, opponent_id, count(*) as games, sum(case when won then 1 else 0 end)::bigint as wins
from pairs group by hero_id, opponent_id
"""


def approx_hero_stat_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of gold per minute per hero."""
    return ops.hero_gpm_quantiles(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))


def approx_distinct_players_per_hero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct public accounts per catalogue hero."""
    return ops.hero_distinct_players(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))


def unknown_hero_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks of hero ids missing from the catalogue, or null."""
    return ops.unknown_hero_picks(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))


UNKNOWN_HERO_PICKS_SQL = """
with p as (select match_id, start_time, u.p.hero_id as hero_id from matches, unnest(players) as u(p))
select hero_id, count(*) as picks, count(distinct match_id) as matches,
       min(start_time) as first_start, max(start_time) as last_start
from p where hero_id is null or hero_id not in (select id from heroes)
group by hero_id
"""


STREAM_HERO_PICK_COUNTS_SQL = """
select u.p.hero_id as hero_id, count(*) as picks
from matches, unnest(players) as u(p)
group by 1
"""


def hero_pair_synergy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, wins and win rate of every pair of heroes on the same side."""
    return ops.hero_synergy(tables.matches(spark, tables_dir))


HERO_PAIR_SYNERGY_SQL = """
with p as (
  select match_id, radiant_win, u.p.hero_id as hero, u.p.player_slot < 128 as radiant
  from matches, unnest(players) as u(p)
  where radiant_win is not null and u.p.hero_id is not null and u.p.player_slot is not null),
o as (select match_id, bool_or(radiant_win) as radiant_won, bool_or(not radiant_win) as dire_won
      from p group by match_id),
s as (select distinct match_id, hero, radiant from p),
pairs as (
  select a.match_id, a.hero as hero_id, b.hero as partner_id,
         bool_or(case when a.radiant then o.radiant_won else o.dire_won end) as won
  from s a join s b on a.match_id = b.match_id and a.radiant = b.radiant and a.hero < b.hero
  join o on o.match_id = a.match_id
  group by a.match_id, a.hero, b.hero)
select hero_id, partner_id, count(*) as games, sum(case when won then 1 else 0 end)::bigint as wins,
       sum(case when won then 1 else 0 end) / count(*) as win_rate
from pairs group by hero_id, partner_id
"""


def daily_hero_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks per UTC start day and hero, with the share of that day's picks."""
    return ops.daily_picks(tables.matches(spark, tables_dir)).select("day", "hero_id", "picks", "day_share")


DAILY_HERO_PICKS_SQL = """
with p as (
  select (date '1970-01-01' + (start_time // 86400)::int) as day, u.p.hero_id as hero_id
  from matches, unnest(players) as u(p)),
c as (select day, hero_id, count(*) as picks from p group by 1, 2)
select day, hero_id, picks, 100.0 * picks / sum(picks) over (partition by day) as day_share from c
"""


def player_hero_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and wins of every public account on every hero it played."""
    return ops.account_hero_pool(tables.matches(spark, tables_dir))


PLAYER_HERO_POOL_SQL = """
select u.p.account_id as account_id, u.p.hero_id as hero_id, count(*) as games,
       sum(case when radiant_win = (u.p.player_slot < 128) then 1 else 0 end)::bigint as wins
from matches, unnest(players) as u(p)
where radiant_win is not null and u.p.player_slot is not null
  and u.p.account_id is not null and u.p.account_id <> 4294967295
group by 1, 2
"""
