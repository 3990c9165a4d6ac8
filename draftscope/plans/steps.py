"""Single steps of the analyses, each run as a query over the tables.

These expose the intermediate results that the end-to-end queries build
on (player rows, side and outcome filters, labelled pairs, joins with the
catalogue, counts, vectors, clustering output), so each can be inspected
or checked on its own.  Every function takes a session and the table
folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftscope import schemas
from draftscope.functions.expressions import is_radiant, is_winner, rounded_percentage, skill_level
from draftscope.functions.vectors import dense_vector
from draftscope.operators import clustering, heroes as hero_ops, matches as match_ops, teams as team_ops
from draftscope.operators.catalog import join_names
from draftscope.operators.examples import stat_vectors
from draftscope.operators.players import unnest_players
from draftscope.sources import payloads as P
from draftscope.sources import tables


def unnest_players_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per player with its match id, ingest time and list position."""
    return unnest_players(
        tables.matches(spark, tables_dir),
        schemas.SEQUENCE_PLAYER_NAMES,
        ("match_id", "ingested_at"),
        index_column="player_index",
    )


def filter_radiant_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows Radiant won; null outcomes drop."""
    won = tables.matches(spark, tables_dir).where(F.col("radiant_win"))
    return match_ops.summarize(won).select(*match_ops.CURRENT_COLUMNS)


def filter_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player rows with their side, split at slot 128; null slots drop."""
    rows = unnest_players(tables.matches(spark, tables_dir), ["player_slot", "hero_id"], ("match_id",), "player_index")
    rows = rows.where(F.col("player_slot").isNotNull())
    return rows.withColumn("side", F.when(is_radiant(), "radiant").otherwise("dire"))


def filter_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player rows on the winning side."""
    rows = unnest_players(
        tables.matches(spark, tables_dir), ["player_slot", "hero_id"], ("match_id", "radiant_win"), "player_index"
    )
    return rows.where(F.coalesce(is_winner(), F.lit(False))).drop("radiant_win")


def _labelled_pairs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pairs = team_ops.team_matchups(tables.matches(spark, tables_dir))
    winner_first = pairs.select(
        "match_id", F.lit(1.0).alias("label"), F.col("winner_team").alias("first_team"), F.col("loser_team").alias("second_team")
    )
    loser_first = pairs.select(
        "match_id", F.lit(0.0).alias("label"), F.col("loser_team").alias("first_team"), F.col("winner_team").alias("second_team")
    )
    return winner_first, loser_first


def label_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner-first pairs labelled 1.0 and loser-first pairs labelled 0.0."""
    winner_first, loser_first = _labelled_pairs(spark, tables_dir)
    return winner_first.unionByName(loser_first)


def mirror_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both orientations of every pair from one scan: two rows per match, classes balanced."""
    pairs = team_ops.team_matchups(tables.matches(spark, tables_dir))
    both = F.array(
        F.struct(F.lit(0.0).alias("label"), F.col("loser_team").alias("first_team"), F.col("winner_team").alias("second_team")),
        F.struct(F.lit(1.0).alias("label"), F.col("winner_team").alias("first_team"), F.col("loser_team").alias("second_team")),
    )
    return pairs.select("match_id", F.inline(both))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirrored examples with the side of the seeded match split they fall on."""
    return label_examples(spark, tables_dir).withColumn("in_train", team_ops.in_train())


def join_hero_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick counts with display names; ids missing from the catalogue drop."""
    counts = hero_ops.pick_counts(unnest_players(tables.matches(spark, tables_dir), ["hero_id"]))
    return join_names(counts, tables.heroes(spark, tables_dir), "hero_id").select("hero_id", "localized_name", "picks")


def count_by_hero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks per hero id, null as its own group."""
    return hero_ops.pick_counts(unnest_players(tables.matches(spark, tables_dir), ["hero_id"]))


def top_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten catalogue heroes with most picks, ties to the lower id."""
    counts = hero_ops.with_pick_share(count_by_hero(spark, tables_dir))
    named = join_names(counts, tables.heroes(spark, tables_dir), "hero_id")
    return named.orderBy(F.desc("picks"), F.asc("hero_id")).limit(10).select("hero_id", "localized_name", "picks")


def is_winner_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player row with whether its side won (null when unknown)."""
    rows = unnest_players(
        tables.matches(spark, tables_dir), ["player_slot"], ("match_id", "radiant_win"), "player_index"
    )
    return rows.withColumn("is_winner", is_winner())


def rounded_percentage_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hero's share of all picks, unrounded and rounded half up."""
    counts = hero_ops.with_pick_share(count_by_hero(spark, tables_dir))
    total = F.sum("picks").over(Window.partitionBy())
    return counts.select(
        "hero_id", "picks", "percent", rounded_percentage("picks", total).alias("rounded_percent")
    )


def pick_share_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hero id's unrounded share of all picks."""
    counts = count_by_hero(spark, tables_dir)
    return hero_ops.with_pick_share(counts).select("hero_id", "picks", "percent")


def skill_level_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill code and label of every valid history page's request."""
    payloads = tables.match_payloads(spark, tables_dir).where(F.col("endpoint") == "history")
    counters = P.history_counters(P.judge(payloads, ("history",)))
    return counters.select("payload_id", "skill", skill_level("skill").alias("skill_level"))


def dense_vector_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's six role statistics as a dense ML vector."""
    rows = stat_vectors(tables.matches(spark, tables_dir))
    return rows.select("match_id", "player_slot", "hero_id", dense_vector("features").alias("features"))


def pair_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning and losing team of each current match, paired inside its own row."""
    current = match_ops.current_matches(
        match_ops.with_player_fields(tables.matches(spark, tables_dir), "hero_id", "player_slot")
    )
    return team_ops.pair_teams_per_row(current)


def _roles(spark: SparkSession, tables_dir: str):
    rows = clustering.clustered_rows(tables.matches(spark, tables_dir))
    return clustering.fit_roles(rows)


def count_by_hero_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered rows per hero and role; empty pairs are absent."""
    fit = _roles(spark, tables_dir)
    return fit.assigned.groupBy("hero_id", clustering.role_column(fit).alias("predicted_role")).agg(
        F.count(F.lit(1)).alias("count")
    )


def join_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hero and role: its clustered rows there and its clustered rows in all."""
    fit = _roles(spark, tables_dir)
    per = fit.assigned.groupBy("hero_id", clustering.role_column(fit).alias("predicted_role")).agg(
        F.count(F.lit(1)).alias("count")
    )
    totals = per.groupBy("hero_id").agg(F.sum("count").alias("total"))
    return per.join(totals, "hero_id")


def role_name_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each role centre's cluster number and name."""
    return _roles(spark, tables_dir).centers.select("cluster", "predicted_role", "gold_per_min")


COUNT_BY_HERO_SQL = """
select u.p.hero_id as hero_id, count(*) as picks from matches, unnest(players) as u(p) group by 1
"""

PICK_SHARE_SQL = """
with c as (select u.p.hero_id as hero_id, count(*) as picks from matches, unnest(players) as u(p) group by 1)
select hero_id, picks, 100.0 * picks / sum(picks) over () as percent from c
"""

JOIN_HERO_NAMES_SQL = """
with c as (select u.p.hero_id as hero_id, count(*) as picks from matches, unnest(players) as u(p) group by 1)
select c.hero_id, h.localized_name, c.picks from c join heroes h on h.id = c.hero_id
"""

TOP_HEROES_SQL = """
with c as (select u.p.hero_id as hero_id, count(*) as picks from matches, unnest(players) as u(p) group by 1)
select c.hero_id, h.localized_name, c.picks from c join heroes h on h.id = c.hero_id
order by c.picks desc, c.hero_id limit 10
"""

FILTER_RADIANT_WINS_SQL = """
select match_id, match_seq_num, radiant_win, duration, pre_game_duration, start_time,
       tower_status_radiant, tower_status_dire, barracks_status_radiant, barracks_status_dire,
       cluster, first_blood_time, lobby_type, human_players, leagueid, positive_votes,
       negative_votes, game_mode, flags, radiant_score, dire_score,
       case when players is null then null else len(players) end::int as player_count,
       case when players is null then null else list_transform(players, lambda x: x.hero_id) end as hero_ids,
       ingested_at
from matches where radiant_win
"""

_PAIRS = """
with r as (select *, row_number() over (partition by match_id order by ingested_at desc) as rn from matches),
cur as (select * from r where rn = 1 and radiant_win is not null),
p as (
  select match_id, u.p.hero_id as hero_id, radiant_win = (u.p.player_slot < 128) as won
  from cur, unnest(players) as u(p)
  where u.p.player_slot is not null and u.p.hero_id is not null),
t as (
  select match_id,
         list_sort(list(hero_id) filter (where won)) as winner_team,
         list_sort(list(hero_id) filter (where not won)) as loser_team
  from p group by match_id)
"""

PAIR_TEAMS_SQL = _PAIRS + "select * from t where len(winner_team) > 0 and len(loser_team) > 0"

LABEL_EXAMPLES_SQL = """
with p as (
  select match_id, u.p.hero_id as hero_id, radiant_win = (u.p.player_slot < 128) as won
  from matches, unnest(players) as u(p)
  where radiant_win is not null and u.p.player_slot is not null),
t as (
  select match_id,
         list_sort(list(hero_id) filter (where won and hero_id is not null)) as w,
         list_sort(list(hero_id) filter (where not won and hero_id is not null)) as l
  from p group by match_id)
select match_id, 1.0::double as label, w as first_team, l as second_team from t where len(w) > 0 and len(l) > 0
union all
select match_id, 0.0::double as label, l as first_team, w as second_team from t where len(w) > 0 and len(l) > 0
"""
