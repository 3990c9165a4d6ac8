"""Approximate hero statistics within their error bounds, and the payload
upsert against a direct merge of the decoded versions."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F
from draftscope.operators.players import unnest_players
from draftscope.plans import heroes
from draftscope.sources import tables


def test_gpm_quantiles_within_rank_error(spark, small_dir):
    got = {r.hero_id: r for r in heroes.approx_hero_stat_quantiles(spark, small_dir).collect()}
    listed = {r.id for r in tables.heroes(spark, small_dir).collect()}
    rows = unnest_players(tables.matches(spark, small_dir), ["hero_id", "gold_per_min"]).where("gold_per_min is not null").collect()
    values = defaultdict(list)
    for r in rows:
        if r.hero_id in listed:
            values[r.hero_id].append(r.gold_per_min)
    assert set(got) == set(values)
    for h, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[h].rows == n
        for q, v in ((0.5, got[h].gpm_p50), (0.9, got[h].gpm_p90)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack


def test_distinct_players_within_error(spark, small_dir):
    got = {r.hero_id: r for r in heroes.approx_distinct_players_per_hero(spark, small_dir).collect()}
    listed = {r.id for r in tables.heroes(spark, small_dir).collect()}
    rows = unnest_players(tables.matches(spark, small_dir), ["hero_id", "account_id"]).where(
        "account_id is not null and account_id != 4294967295").collect()
    accounts, picks = defaultdict(set), defaultdict(int)
    for r in rows:
        if r.hero_id in listed:
            accounts[r.hero_id].add(r.account_id)
            picks[r.hero_id] += 1
    assert set(got) == set(accounts)
    errors = [abs(got[h].players_estimate - len(a)) / len(a) for h, a in accounts.items()]
    assert max(errors) <= 0.15 and sum(errors) / len(errors) <= 0.05
    assert all(got[h].picks == picks[h] for h in picks)


def _ts(v):
    return v.timestamp() if v is not None else -math.inf
