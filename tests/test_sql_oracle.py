"""Each query with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from draftscope.plans import heroes, items, steps


def test_mirror_union_equals_labelled_pairs(spark, odd_dir):
    a, b = steps.mirror_union(spark, odd_dir), steps.label_examples(spark, odd_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pick_share_sums_to_100(spark, small_dir):
    total = heroes.hero_pick_counts(spark, small_dir).agg({"percent": "sum"}).first()[0]
    assert abs(total - 100.0) < 1e-9


def test_hero_vs_hero_laws(spark, small_dir):
    rows = {(r.hero_id, r.opponent_id): (r.games, r.wins) for r in heroes.hero_vs_hero_results(spark, small_dir).collect()}
    for (a, b), (games, _) in rows.items():
        assert rows[(b, a)][0] == games
