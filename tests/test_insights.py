"""Reports over several tables against DuckDB and direct computations."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from draftscope.plans import insights
from draftscope.sources import tables

WITH_SQL = [
    (insights.item_build_order, insights.ITEM_BUILD_ORDER_SQL),
    (insights.item_timing_win_rates, insights.ITEM_TIMING_WIN_RATES_SQL),
    (insights.hero_item_win_rates, insights.HERO_ITEM_WIN_RATES_SQL),
    (insights.hero_ability_builds, insights.HERO_ABILITY_BUILDS_SQL),
]


def test_landing_delays(spark, small_dir):
    delays, first = defaultdict(list), {}
    for r in tables.matches(spark, small_dir).select("match_id", "cluster", "start_time", "duration", "ingested_at").toPandas().itertuples():
        if r.match_id not in first or r.ingested_at < first[r.match_id].ingested_at:
            first[r.match_id] = r
    for r in first.values():
        delays[r.cluster].append(r.ingested_at.timestamp() - r.start_time - r.duration)
    rows = insights.landing_delay_by_cluster(spark, small_dir).collect()
    assert {r.cluster: r.matches for r in rows} == {c: len(d) for c, d in delays.items()}
    for r in rows:
        own = sorted(delays[r.cluster])
        assert abs(r.max_delay - own[-1]) < 1e-3
        for q, value in ((0.5, r.delay_p50), (0.95, r.delay_p95)):
            near = min(range(len(own)), key=lambda i: abs(own[i] - value))
            assert abs(own[near] - value) < 1e-3 and abs(near + 1 - q * len(own)) <= max(1, 0.01 * len(own))
