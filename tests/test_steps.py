"""Single steps of the analyses against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import json
import urllib.parse
from collections import Counter
from fractions import Fraction
from math import floor

import pytest

from draftscope import schemas
from draftscope.plans import exports, roles, steps, teams
from draftscope.schemas import ROLE_NAMES, ROLE_STATS
from draftscope.sources import tables


@pytest.fixture(scope="module")
def players(spark, odd_dir):
    """Match row, list position and fields of every player."""
    rows = tables.matches(spark, odd_dir).collect()
    return [(m, i, p) for m in rows for i, p in enumerate(m.players or [])]


def _won(match, player):
    if match.radiant_win is None or player.player_slot is None:
        return None
    return match.radiant_win == (player.player_slot < 128)


def _same(frame, columns, want):
    assert Counter(map(repr, map(tuple, frame.select(columns).collect()))) == Counter(map(repr, want))


def test_player_rows_and_filters(spark, odd_dir, players):
    fields = schemas.SEQUENCE_PLAYER_NAMES
    _same(
        steps.unnest_players_step(spark, odd_dir), ["match_id", "ingested_at", "player_index", *fields],
        [(m.match_id, m.ingested_at, i, *(p[f] for f in fields)) for m, i, p in players],
    )
    placed = ["match_id", "player_index", "player_slot"]
    _same(
        steps.filter_side(spark, odd_dir), [*placed, "hero_id", "side"],
        [(m.match_id, i, p.player_slot, p.hero_id, "radiant" if p.player_slot < 128 else "dire")
         for m, i, p in players if p.player_slot is not None],
    )
    _same(
        steps.filter_winners(spark, odd_dir), [*placed, "hero_id"],
        [(m.match_id, i, p.player_slot, p.hero_id) for m, i, p in players if _won(m, p)],
    )
    _same(steps.is_winner_step(spark, odd_dir), [*placed, "is_winner"], [(m.match_id, i, p.player_slot, _won(m, p)) for m, i, p in players])


def test_dense_vectors_hold_the_statistics(spark, odd_dir, players):
    rows = steps.dense_vector_step(spark, odd_dir).collect()
    got = Counter((r.match_id, r.player_slot, r.hero_id, tuple(r.features.toArray())) for r in rows)
    assert got == Counter(
        (m.match_id, p.player_slot, p.hero_id, tuple(float(p[s]) for s in ROLE_STATS))
        for m, _, p in players if all(p[s] is not None for s in ROLE_STATS)
    )


def test_rounded_pick_shares(spark, odd_dir, players):
    picks = Counter(p.hero_id for _, _, p in players)
    want = [(h, n, floor(Fraction(100 * n, len(players)) + Fraction(1, 2))) for h, n in picks.items()]
    _same(steps.rounded_percentage_step(spark, odd_dir), ["hero_id", "picks", "rounded_percent"], want)


def test_examples_fall_on_the_side_of_their_match(spark, odd_dir):
    rows = steps.train_test_split(spark, odd_dir).collect()
    assert rows and len(rows) == steps.label_examples(spark, odd_dir).count()
    for r in rows:
        digest = hashlib.md5(f"1234:{r.match_id}".encode()).hexdigest()
        assert r.in_train == (int(digest[:8], 16) % 100 < 70)


def test_exported_payloads_hold_every_record(spark, odd_dir):
    rows = exports.export_payloads(spark, odd_dir).collect()
    keys = {e: Counter(r.key for r in rows if r.endpoint == e) for e in ("sequence", "details", "history")}
    assert keys["sequence"] == Counter(r.match_id for r in tables.matches(spark, odd_dir).collect())
    assert keys["details"] == Counter(r.match_id for r in tables.match_details(spark, odd_dir).collect())
    bodies = {r.payload_id: json.loads(r.body)["result"]["matches"] for r in
              tables.match_payloads(spark, odd_dir).where("endpoint = 'history'").collect() if r.payload_id in keys["history"]}
    for r in rows:
        told = json.loads(r.json)
        if r.endpoint == "sequence":
            assert told["match_id"] == r.key
        elif r.endpoint == "history":
            assert [m["match_id"] for m in told["result"]["matches"]] == [m["match_id"] for m in bodies[r.key]]


def test_written_matchups_read_back(spark, odd_dir):
    columns = ["match_id", "winner_team", "loser_team"]
    want = [tuple(r) for r in teams.team_matchups(spark, odd_dir).select(columns).collect()]
    assert want
    _same(teams.write_matchups_json(spark, odd_dir), columns, want)


def test_role_counts_and_report(spark, tiny_dir):
    assigned = roles.player_role_assignments(spark, tiny_dir).collect()
    count, total = Counter((r.hero_id, r.predicted_role) for r in assigned), Counter(r.hero_id for r in assigned)
    _same(steps.count_by_hero_cluster(spark, tiny_dir), ["hero_id", "predicted_role", "count"], [(*k, n) for k, n in count.items()])
    _same(
        steps.join_group_totals(spark, tiny_dir), ["hero_id", "predicted_role", "count", "total"],
        [(*k, n, total[k[0]]) for k, n in count.items()],
    )
    named = steps.role_name_step(spark, tiny_dir).orderBy("gold_per_min").collect()
    assert [r.predicted_role for r in named] == list(ROLE_NAMES)
    heroes = {r.id: r.localized_name for r in tables.heroes(spark, tiny_dir).collect()}
    want = [(h, heroes[h], role, floor(Fraction(100 * n, total[h]) + Fraction(1, 2))) for (h, role), n in count.items() if h in heroes]
    _same(roles.write_roles_csv(spark, tiny_dir), ["hero_id", "localized_name", "predicted_role", "percentage"], want)
