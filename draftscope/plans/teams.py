"""Team and example queries: hero lists, pairings, the split and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftscope.operators import examples, teams
from draftscope.session import new_work_dir
from draftscope.sinks import writers
from draftscope.sources import tables


def teams_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning and losing hero list of each match."""
    return teams.teams_by_outcome(tables.matches(spark, tables_dir))


_DECIDED = """
p as (
  select match_id, u.p.hero_id as hero_id,
         case when radiant_win = (u.p.player_slot < 128) then 1.0 else 0.0 end as label
  from matches, unnest(players) as u(p)
  where radiant_win is not null and u.p.player_slot is not null)
"""

TEAMS_BY_OUTCOME_SQL = f"""
with {_DECIDED}
select match_id, label::double as label,
       coalesce(list_sort(list(hero_id) filter (where hero_id is not null)), []::bigint[]) as herolist
from p group by match_id, label
"""


def teams_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radiant and Dire hero list of each match."""
    return teams.teams_by_side(tables.matches(spark, tables_dir))


TEAMS_BY_SIDE_SQL = """
with p as (
  select match_id, u.p.hero_id as hero_id,
         case when u.p.player_slot < 128 then 'radiant' else 'dire' end as side
  from matches, unnest(players) as u(p) where u.p.player_slot is not null)
select match_id, side,
       coalesce(list_sort(list(hero_id) filter (where hero_id is not null)), []::bigint[]) as heroes
from p group by match_id, side
"""


def team_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning team against losing team of every decided, two-sided match."""
    return teams.team_matchups(tables.matches(spark, tables_dir))


TEAM_MATCHUPS_SQL = f"""
with {_DECIDED},
t as (
  select match_id,
         list_sort(list(hero_id) filter (where label = 1.0 and hero_id is not null)) as winner_team,
         list_sort(list(hero_id) filter (where label = 0.0 and hero_id is not null)) as loser_team
  from p group by match_id)
select * from t where len(winner_team) > 0 and len(loser_team) > 0
"""


def match_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 70/30 train/test side of every distinct match."""
    return teams.match_split(tables.matches(spark, tables_dir))


MATCH_SPLIT_SQL = """
with ids as (select distinct match_id from matches),
b as (select match_id, (('0x' || substr(md5('1234:' || match_id::varchar), 1, 8))::ubigint % 100)::int as bucket from ids)
select match_id, bucket, bucket < 70 as in_train from b
"""


def team_hero_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team of each decided match as a count vector over the hero catalogue."""
    out, _ = examples.team_vectors(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))
    return out


_POSITIONS = """
pos as (select id, (row_number() over (order by id) - 1)::int as pos from heroes),
hsize as (select count(*)::int as h from heroes)
"""

TEAM_HERO_VECTORS_SQL = f"""
with {_DECIDED}, {_POSITIONS},
teams as (select distinct match_id, label from p),
c as (select p.match_id, p.label, pos.pos, count(*)::double as n
      from p join pos on pos.id = p.hero_id group by 1, 2, 3),
v as (select match_id, label, list(pos order by pos) as indices, list(n order by pos) as vals
      from c group by 1, 2)
select t.match_id, t.label::double as label, hsize.h as size,
       coalesce(v.indices, []::int[]) as indices, coalesce(v.vals, []::double[]) as "values"
from teams t left join v using (match_id, label), hsize
"""


def matchup_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two mirrored labelled examples per decided, two-sided match."""
    out, _ = examples.matchup_examples(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))
    return out


MATCHUP_EXAMPLES_SQL = f"""
with {_DECIDED}, {_POSITIONS},
paired as (
  select match_id from p group by match_id
  having count(hero_id) filter (where label = 1.0) > 0 and count(hero_id) filter (where label = 0.0) > 0),
c as (select p.match_id, p.label, pos.pos, count(*)::double as n
      from p join pos on pos.id = p.hero_id where p.match_id in (select match_id from paired)
      group by 1, 2, 3),
e as (
  select pr.match_id, x.label, c.label as team, case when c.label = x.label then c.pos else c.pos + hsize.h end as idx, c.n
  from paired pr cross join (select 1.0 as label union all select 0.0) x
  join c on c.match_id = pr.match_id, hsize)
select pr.match_id, x.label::double as label, 2 * hsize.h as size,
       coalesce((select list(idx order by idx) from e where e.match_id = pr.match_id and e.label = x.label), []::int[]) as indices,
       coalesce((select list(n order by idx) from e where e.match_id = pr.match_id and e.label = x.label), []::double[]) as "values"
from paired pr cross join (select 1.0 as label union all select 0.0) x, hsize
"""


def item_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decided player row's six item slots as a labelled count vector."""
    out, _ = examples.item_vectors(tables.matches(spark, tables_dir), tables.item_catalog(spark, tables_dir))
    return out


ITEM_COUNT_VECTORS_SQL = """
with vocab as (select 0::bigint as id union all select id from item_catalog),
pos as (select id, (row_number() over (order by id) - 1)::int as pos from vocab),
isize as (select count(*)::int as n from vocab),
p as (
  select row_number() over () as rid, match_id, u.p as s,
         case when radiant_win = (u.p.player_slot < 128) then 1.0 else 0.0 end as label
  from matches, unnest(players) as u(p)
  where radiant_win is not null and u.p.player_slot is not null),
flat as (
  select rid, s.item_0 as item from p union all select rid, s.item_1 from p union all
  select rid, s.item_2 from p union all select rid, s.item_3 from p union all
  select rid, s.item_4 from p union all select rid, s.item_5 from p),
c as (select rid, pos.pos, count(*)::double as n from flat join pos on pos.id = flat.item group by 1, 2),
v as (select rid, list(pos order by pos) as indices, list(n order by pos) as vals from c group by rid)
select p.match_id, p.s.player_slot as player_slot, p.label::double as label, isize.n as size,
       coalesce(v.indices, []::int[]) as indices, coalesce(v.vals, []::double[]) as "values"
from p left join v using (rid), isize
"""


def stat_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-statistic feature array of each player row, the clustering input."""
    return examples.stat_vectors(tables.matches(spark, tables_dir))


STAT_VECTORS_SQL = """
select match_id, u.p.player_slot as player_slot, u.p.hero_id as hero_id,
       [u.p.kills::double, u.p.assists::double, u.p.deaths::double, u.p.gold_per_min::double,
        u.p.last_hits::double, u.p.xp_per_min::double] as features
from matches, unnest(players) as u(p)
where u.p.kills is not null and u.p.assists is not null and u.p.deaths is not null
  and u.p.gold_per_min is not null and u.p.last_hits is not null and u.p.xp_per_min is not null
"""


def write_matchups_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the team pairings as JSON files and reads them back."""
    path = new_work_dir(spark, "team_matchups_json")
    pairs = teams.team_matchups(tables.matches(spark, tables_dir))
    writers.write_matchups_json(pairs, path)
    return spark.read.schema(pairs.schema).json(path)
