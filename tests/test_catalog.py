"""Vector positions of catalogue ids, close together or far apart."""

from __future__ import annotations

import pytest

from draftscope.operators.catalog import Positions


@pytest.mark.parametrize("ids", [[7, 3, 12, 5], [3, 9_000_000_000, -4]])
def test_positions_are_ranks_and_null_for_unlisted_ids(spark, ids):
    positions = Positions(spark.createDataFrame([(i,) for i in ids], "id long"), leading=[0])
    asked = [0, *ids, 4, -1, 2**62, -(2**63), None]
    rows = spark.createDataFrame([(i,) for i in asked], "id long").select("id", positions.of("id").alias("position"))
    want = {i: place for place, i in enumerate([0, *sorted(ids)])}
    assert [(r.id, r.position) for r in rows.collect()] == [(i, want.get(i)) for i in asked]


def test_lookup_does_not_search_all_ids(spark):
    ids = spark.range(1, 300)
    plan = ids.select(Positions(ids).of("id"))._jdf.queryExecution().optimizedPlan().toString()
    assert "element_at" not in plan and "map(" not in plan
