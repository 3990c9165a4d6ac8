"""Generated match tables (made up for the test) with repeated match ids,
null outcomes, null slots and heroes, one-sided rosters and unknown heroes:
team builders and the hero-pair report agree with plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from draftscope import schemas
from draftscope.operators import heroes, teams

TS = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

player = st.tuples(st.sampled_from([0, 1, 2, 127, 128, 129, None]), st.sampled_from([1, 2, 3, 4, 999, None]))
row = st.tuples(st.integers(1, 4), st.sampled_from([True, False, None]), st.lists(player, max_size=6) | st.none())


def _frame(spark, rows):
    data = []
    for match_id, radiant_win, roster in rows:
        r = {c: 0 for c in schemas.MATCH_COLUMN_NAMES}
        players = None
        if roster is not None:
            players = []
            for slot, hero in roster:
                p = {n: None for n in schemas.SEQUENCE_PLAYER_NAMES}
                p.update(player_slot=slot, hero_id=hero)
                players.append(p)
        r.update(match_id=match_id, radiant_win=radiant_win, players=players, ingested_at=TS)
        data.append(r)
    return spark.createDataFrame(data, schemas.MATCHES_SCHEMA)


def _decided(rows):
    for match_id, radiant_win, roster in rows:
        if radiant_win is None or roster is None:
            continue
        for slot, hero in roster:
            if slot is not None:
                yield match_id, radiant_win == (slot < 128), slot < 128, hero, radiant_win


@settings(max_examples=12, deadline=None)
@given(st.lists(row, max_size=8))
def test_teams_and_matchups(spark, rows):
    df = _frame(spark, rows)
    want_teams = defaultdict(list)
    for match_id, won, _, hero, _ in _decided(rows):
        want_teams[(match_id, 1.0 if won else 0.0)].append(hero)
    want = {k: sorted(h for h in v if h is not None) for k, v in want_teams.items()}
    got = {(r.match_id, r.label): list(r.herolist) for r in teams.teams_by_outcome(df).collect()}
    assert got == want
    pairs = {m: (want.get((m, 1.0), []), want.get((m, 0.0), [])) for m, _ in want}
    want_pairs = {m: p for m, p in pairs.items() if p[0] and p[1]}
    got_pairs = {r.match_id: (list(r.winner_team), list(r.loser_team)) for r in teams.team_matchups(df).collect()}
    assert got_pairs == want_pairs


@settings(max_examples=12, deadline=None)
@given(st.lists(row, max_size=8))
def test_hero_vs_hero(spark, rows):
    df = _frame(spark, rows)
    sides = defaultdict(set)
    outcome = defaultdict(set)
    for match_id, _, radiant, hero, radiant_win in _decided(rows):
        if hero is not None:
            sides[match_id].add((radiant, hero))
            outcome[match_id].add(radiant_win)
    want = defaultdict(lambda: [0, 0])
    for m, s in sides.items():
        met = {}
        for side_a, a in s:
            for side_b, b in s:
                if side_a != side_b and a != b:
                    won = (True in outcome[m]) if side_a else (False in outcome[m])
                    met[(a, b)] = met.get((a, b), False) or won
        for key, won in met.items():
            want[key][0] += 1
            want[key][1] += int(won)
    got = {(r.hero_id, r.opponent_id): [r.games, r.wins] for r in heroes.hero_vs_hero(df).collect()}
    assert got == dict(want)
