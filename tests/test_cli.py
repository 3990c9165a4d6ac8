"""The command line lists and runs queries."""

from __future__ import annotations

import os

from draftscope.__main__ import main


def test_runs_a_query_to_a_folder(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["most_played_heroes", "--tables", tiny_dir, "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 10
