"""Streams that follow accounts and matches: same rows as direct computations, across restarts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from draftscope.sources import tables
from draftscope.streaming import tracking


def test_a_late_match_joins_sessions():
    apart = np.array([(1, 0, 2_000), (2, 5_000, 7_000)])
    assert tracking.sessions_of(apart) == [(0, 2_000, 1), (5_000, 7_000, 1)]
    late = np.array([(3, 3_800, 3_900), (1, 0, 2_000), (2, 5_000, 7_000)])
    assert tracking.sessions_of(late) == [(0, 7_000, 3)]
    inside = np.array([(1, 0, 9_000), (2, 100, 200), (3, 10_800, 10_900), (3, 12_701, 12_800)])
    assert tracking.sessions_of(inside) == [(0, 10_900, 3), (12_701, 12_800, 1)]
