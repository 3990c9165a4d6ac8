"""Item sets, account ratings, gaps and overlaps against direct computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from draftscope.operators import items as item_ops
from draftscope.plans import items
from draftscope.sources import tables


def test_item_sets_of_a_few_players(spark):
    # Made-up inventories of two matches; the last player holds nothing.
    held = [(1, 2, 3, 0, None, 2), (3, 2, 1, 1, 0, 0), (1, 2, 9, 0, 0, 0), (0, 0, 0, 0, 0, 0)]
    players = ", ".join(
        f"named_struct('player_slot', {slot}, " + ", ".join(f"'item_{i}', cast({'null' if v is None else v} as bigint)" for i, v in enumerate(row)) + ")"
        for slot, row in zip((0, 128, 1, 2), held)
    )
    matches = spark.sql(f"select 1L match_id, true radiant_win, array({players}) players")
    rows = {tuple(r["items"]): tuple(r)[1:] for r in item_ops.item_sets(matches, 0.5).collect()}
    assert rows == {
        (1, 2): (3, 0.75, pytest.approx(0.75 / 0.5625), 2, 2 / 3), (1, 3): (2, 0.5, pytest.approx(0.5 / 0.375), 1, 0.5),
        (2, 3): (2, 0.5, pytest.approx(0.5 / 0.375), 1, 0.5), (1, 2, 3): (2, 0.5, pytest.approx(0.5 / (0.75 * 0.75 * 0.5)), 1, 0.5),
    }
    assert item_ops.item_sets(matches.limit(0)).collect() == []


def direct_ratings(rows):
    """Glicko-1 in plain Python over the latest copy of each match."""
    latest = {}
    for r in rows:
        if r.match_id not in latest or r.ingested_at > latest[r.match_id].ingested_at:
            latest[r.match_id] = r
    weeks = defaultdict(list)
    for r in latest.values():
        sides = {True: [], False: []}
        for slot, account in zip(r.player_slot or [], r.account_id or []):
            if slot is not None and account not in (None, 4294967295):
                sides[slot < 128].append(account)
        if r.radiant_win is not None and sides[True] and sides[False]:
            day = dt.datetime.fromtimestamp(r.start_time, dt.timezone.utc).date()
            weeks[day - dt.timedelta(days=day.weekday())].append((sides, r.radiant_win))
    q, state = math.log(10) / 400, {}
    for week in sorted(weeks):
        met = defaultdict(list)
        for sides, radiant_win in weeks[week]:
            for side, own in sides.items():
                others = [state.get(a, (1500, 350, 0, 0)) for a in sides[not side]]
                R, D = (sum(o[i] for o in others) / len(others) for i in (0, 1))
                for account in own:
                    met[account].append((R, D, radiant_win == side))
        new = {}
        for account, games in met.items():
            r, d, n, wins = state.get(account, (1500, 350, 0, 0))
            information = surprise = 0
            for R, D, won in games:
                g = 1 / math.sqrt(1 + 3 * (q * D / math.pi) ** 2)
                e = 1 / (1 + 10 ** (-g * (r - R) / 400))
                information += q * q * g * g * e * (1 - e)
                surprise += g * (won - e)
            v = 1 / d**2 + information
            new[account] = (r + q / v * surprise, 1 / math.sqrt(v), n + len(games), wins + sum(w for _, _, w in games))
        state |= new
    return state
