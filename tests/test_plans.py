"""Physical plans: no Python evaluation, pruned nested reads, expected shuffles."""

from __future__ import annotations

import re

import pytest

from draftscope.plans import heroes, items, steps, teams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


BATCH_QUERIES = [
    heroes.most_played_heroes, heroes.hero_pick_counts, heroes.hero_win_rates, heroes.hero_vs_hero_results,
    heroes.hero_pair_synergy, heroes.daily_hero_picks, items.item_usage_counts, items.item_win_rates,
     teams.team_matchups,
    teams.matchup_examples, teams.item_count_vectors,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_evaluation(spark, tiny_dir, query):
    plan = _plan(query(spark, tiny_dir))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_hero_queries_read_only_needed_player_fields(spark, tiny_dir):
    text = _formatted(heroes.hero_win_rates(spark, tiny_dir))
    schemas_read = re.findall(r"ReadSchema: (struct<.*)", text)
    match_scan = [s for s in schemas_read if "players" in s][0]
    assert "kills" not in match_scan and "hero_id" in match_scan and "player_slot" in match_scan


def test_pick_share_scans_matches_once(spark, tiny_dir):
    text = _formatted(heroes.most_played_heroes(spark, tiny_dir))
    assert len([s for s in re.findall(r"ReadSchema: (struct<.*)", text) if "players" in s]) == 1


@pytest.mark.parametrize("query, fields", [
    
    (steps.filter_radiant_wins, {"hero_id"}), (steps.pair_teams, {"hero_id", "player_slot"}),
])
def test_only_needed_player_fields_are_read(spark, tiny_dir, query, fields):
    read = re.findall(r"ReadSchema: .*?players:array<struct<([^>]*)>>", _formatted(query(spark, tiny_dir)))
    assert read and {f.split(":")[0] for r in read for f in r.split(",")} == fields
