"""Catalogue ids, the shared work folder and sessions without one."""

from __future__ import annotations

import os
import subprocess
import sys

from draftscope.session import checkpoint_root, new_work_dir, settled, sorted_ids


def test_sorted_ids_drop_nulls(spark):
    df = spark.createDataFrame([(3,), (1,), (None,), (3,)], "id bigint")
    assert sorted_ids(df) == [1, 3]


def test_work_dirs_are_fresh_and_under_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_jobs_run_in_a_session_without_a_checkpoint_folder(tiny_dir, scratch):
    env = os.environ | {"SPARK_CONF_DIR": scratch}
    command = [sys.executable, "-m", "draftscope", "predict_win_by_both_teams", "--tables", tiny_dir]
    done = subprocess.run(command, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]


def test_partitions_of_a_fit_grow_with_its_rows(spark):
    rows = spark.range(2000)
    assert settled(rows, "id").rdd.getNumPartitions() == 16
    assert settled(rows, "id", rows_per_partition=50).rdd.getNumPartitions() == 40
