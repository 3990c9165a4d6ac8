"""Hand-written matches covering boundaries: catalogue gaps, one-sided and
repeated-hero matches, unknown heroes, empty players and null outcomes."""

from __future__ import annotations

import datetime as dt

import pytest

from draftscope import schemas
from draftscope.functions.expressions import is_winner, role_name, rounded_percentage, skill_level
from draftscope.functions.vectors import with_sparse_features
from draftscope.operators import examples, heroes, items, players, teams
from draftscope.operators.catalog import Positions

TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
CATALOGUE = [1, 2, 3, 5, 7, 113]

# Matches made up for the test: match id -> (radiant_win, [(slot, hero), ...]).
FIXTURE = {
    2400000001: (True, [(0, 1), (1, 2), (128, 3), (129, 113)]),
    2400000002: (False, [(0, 1), (127, 3), (128, 2), (129, 5)]),
    2400000003: (True, [(0, 1), (1, 5), (128, 1), (129, 999)]),
    2400000004: (True, [(0, 2), (1, 2)]),
    2400000005: (True, []),
    2400000006: (None, [(0, 1), (128, 3)]),
}


def _player(slot, hero, items_=(0, 0, 0, 0, 0, 0)):
    p = {n: None for n in schemas.SEQUENCE_PLAYER_NAMES}
    p.update(player_slot=slot, hero_id=hero)
    p.update({f"item_{i}": v for i, v in enumerate(items_)})
    return p


def _row(match_id, radiant_win, roster):
    r = {c: 0 for c in schemas.MATCH_COLUMN_NAMES}
    r.update(match_id=match_id, radiant_win=radiant_win, players=[_player(s, h) for s, h in roster], ingested_at=TS)
    return r


@pytest.fixture(scope="module")
def fixture_matches(spark):
    rows = [_row(m, w, roster) for m, (w, roster) in FIXTURE.items()]
    return spark.createDataFrame(rows, schemas.MATCHES_SCHEMA)


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame([(i, f"hero_{i}", f"Hero {i}") for i in CATALOGUE], schemas.HEROES_SCHEMA)


def test_unnest_players_count(fixture_matches):
    assert players.unnest_players(fixture_matches, ["hero_id"]).count() == 16


def test_is_winner_counts(fixture_matches):
    rows = players.unnest_players(fixture_matches, ["player_slot"], ("radiant_win",))
    got = [r.w for r in rows.select(is_winner().alias("w")).collect()]
    assert got.count(True) == 8 and got.count(False) == 6 and got.count(None) == 2


def test_teams_by_outcome_excludes_null_outcomes(fixture_matches):
    assert teams.teams_by_outcome(fixture_matches).count() == 7


def test_top_heroes_shares(fixture_matches, catalogue):
    got = {r.hero_id: r.percent for r in heroes.top_heroes(fixture_matches, catalogue).collect()}
    assert got == {1: 31.25, 2: 25.0, 3: 18.75, 5: 12.5, 113: 6.25}


def test_matchups(fixture_matches):
    assert sorted(r.match_id for r in teams.team_matchups(fixture_matches).collect()) == [2400000001, 2400000002, 2400000003]
    wins_only = fixture_matches.where("radiant_win")
    assert sorted(r.match_id for r in teams.team_matchups(wins_only).collect()) == [2400000001, 2400000003]


def test_matchup_vectors(fixture_matches, catalogue):
    ex, h = examples.matchup_examples(fixture_matches, catalogue)
    assert h == 6
    got = {(r.match_id, r.label): (r.size, list(r.indices), list(r.values)) for r in ex.collect()}
    want = {
        (2400000001, 1.0): [0, 1, 8, 11],
        (2400000001, 0.0): [2, 5, 6, 7],
        (2400000002, 1.0): [1, 3, 6, 8],
        (2400000002, 0.0): [0, 2, 7, 9],
        (2400000003, 1.0): [0, 3, 6],
        (2400000003, 0.0): [0, 6, 9],
    }
    assert {k: v[1] for k, v in got.items()} == want
    assert all(size == 12 for size, _, _ in got.values())
    assert all(all(x == 1.0 for x in vals) for _, _, vals in got.values())


def test_mirrored_rows_swap_halves(fixture_matches, catalogue):
    ex, h = examples.matchup_examples(fixture_matches, catalogue)
    rows = {(r.match_id, r.label): dict(zip(r.indices, r.values)) for r in ex.collect()}
    for (m, label), v in rows.items():
        if label == 1.0:
            other = rows[(m, 0.0)]
            swapped = {(i + h) % (2 * h): x for i, x in v.items()}
            assert swapped == other


def test_repeated_hero_in_team_vector(fixture_matches, catalogue):
    ex, _ = examples.team_vectors(fixture_matches, catalogue)
    d = {(r.match_id, r.label): (list(r.indices), list(r.values)) for r in ex.collect()}
    assert d[(2400000004, 1.0)] == ([1], [2.0])


def test_sparse_features_vector(spark, fixture_matches, catalogue):
    ex, h = examples.matchup_examples(fixture_matches, catalogue)
    v = with_sparse_features(ex, 2 * h).where("match_id = 2400000001 and label = 1.0").first().features
    assert v.size == 12 and list(v.indices) == [0, 1, 8, 11]


def test_scalar_functions(spark):
    df = spark.createDataFrame([(1, 8, 3, 2), (1, 0, 0, 9)], "part int, total int, p int, s int")
    got = df.select(rounded_percentage("part", "total").alias("r"), role_name("p").alias("n"), skill_level("s").alias("k")).collect()
    assert [tuple(r) for r in got] == [(13, None, "High"), (None, "support", None)]


def test_item_slot_counts(spark):
    m = _row(2400000009, True, [])
    m["players"] = [_player(0, 1, (0, 0, 3, 3, 9, 0))]
    df = spark.createDataFrame([m], schemas.MATCHES_SCHEMA)
    catalog = spark.createDataFrame([(3, "a", "A", 10, False, False), (9, "b", "B", 20, False, False)], schemas.ITEM_CATALOG_SCHEMA)
    usage = {r.item_id: (r.slots, r.players) for r in items.item_usage(df, catalog).collect()}
    assert usage == {0: (3, 1), 3: (2, 1), 9: (1, 1)}
    vec = examples.item_vectors(df, catalog)[0].first()
    assert (vec.size, list(vec.indices), list(vec.values)) == (3, [0, 1, 2], [3.0, 2.0, 1.0])


def test_positions_ignore_unlisted(spark, catalogue):
    pos = Positions(catalogue)
    df = spark.createDataFrame([(1,), (113,), (999,), (None,)], "h bigint")
    assert [r.p for r in df.select(pos.of("h").alias("p")).collect()] == [0, 5, None, None]


def test_hero_vs_hero_with_shared_hero(fixture_matches):
    got = {(r.hero_id, r.opponent_id): (r.games, r.wins) for r in heroes.hero_vs_hero(fixture_matches).collect()}
    # B: Radiant (1, 3) lost to Dire (2, 5).  C: hero 1 on both sides,
    # Radiant (1, 5) beat Dire (1, 999).
    assert got[(5, 1)] == (2, 2)
    assert got[(1, 5)] == (2, 0)
    assert got[(1, 999)] == (1, 1)
    assert got[(999, 1)] == (1, 0)
    assert (1, 1) not in got


def test_same_side_pairs(fixture_matches):
    got = {(r.hero_id, r.partner_id): (r.games, r.wins) for r in heroes.hero_synergy(fixture_matches).collect()}
    # A: Radiant (1, 2) won, Dire (3, 113) lost.  B: Radiant (1, 3) lost, Dire (2, 5) won.
    # C: Radiant (1, 5) won, Dire (1, 999) lost.  D: hero 2 twice makes no pair.  F: undecided.
    assert got == {
        (1, 2): (1, 1), (3, 113): (1, 0), (1, 3): (1, 0), (2, 5): (1, 1), (1, 5): (1, 1), (1, 999): (1, 0),
    }


def test_daily_picks_split_at_utc_midnight(spark):
    rows = []
    for match_id, start in ((2400000020, 86400 * 20000 - 1), (2400000021, 86400 * 20000)):
        r = _row(match_id, True, [(0, 1), (128, 2)])
        r["start_time"] = start
        rows.append(r)
    got = sorted((str(r.day), r.hero_id, r.picks, r.day_share)
                 for r in heroes.daily_picks(spark.createDataFrame(rows, schemas.MATCHES_SCHEMA)).collect())
    assert got == [("2024-10-03", 1, 1, 50.0), ("2024-10-03", 2, 1, 50.0), ("2024-10-04", 1, 1, 50.0), ("2024-10-04", 2, 1, 50.0)]
