"""Role clustering: the fitted clustering is a k-means fixed point, and the
reports agree with the row assignments."""

from __future__ import annotations

import os
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from draftscope.operators import clustering as C
from draftscope.plans import roles
from draftscope.schemas import ROLE_NAMES, ROLE_STATS
from draftscope.sources import tables


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    rows = C.clustered_rows(tables.matches(spark, small_dir))
    return C.fit_roles(rows)


def _arrays(clustering):
    rows = clustering.assigned.select("features", "cluster", "hero_id").collect()
    x = np.array([r.features.toArray() for r in rows])
    labels = np.array([r.cluster for r in rows])
    centers = np.array([[r[s] for s in ROLE_STATS] for r in clustering.centers.orderBy("cluster").collect()])
    return x, labels, centers, [r.hero_id for r in rows]


def test_fixed_point(fitted):
    x, labels, centers, _ = _arrays(fitted)
    nearest = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1).argmin(1)
    assert (nearest == labels).all()
    for c in range(len(centers)):
        members = x[labels == c]
        assert len(members) > 0
        assert np.allclose(members.mean(0), centers[c], rtol=1e-6, atol=0)


def test_a_fit_says_whether_it_converged(spark, tiny_dir, fitted):
    rows = C.clustered_rows(tables.matches(spark, tiny_dir))
    assert fitted.converged and not C.fit_roles(rows, max_iter=1).converged


def test_centres_move_to_the_means_of_their_rows(spark):
    x = np.random.default_rng(3).integers(0, 90, (3000, 6)).astype(float)
    data = spark.createDataFrame([(r,) for r in x.tolist()], "x array<double>").select(array_to_vector("x").alias("features"))
    want = x[:5]
    for _ in range(4):
        near = ((x[:, None] - want) ** 2).sum(-1).argmin(1)
        want = np.array([x[near == c].mean(0) for c in range(5)])
    near = ((x[:, None] - want) ** 2).sum(-1).argmin(1)
    got, sizes, converged = C.moved_centers(data, x[:5], max_iter=4, tol=0.0)
    assert np.allclose(got, want) and sizes.tolist() == np.bincount(near).tolist() and not converged


def test_names_follow_gold_per_min(fitted):
    rows = fitted.centers.orderBy("cluster").collect()
    assert [r.predicted_role for r in rows] == ROLE_NAMES
    gpm = [r.gold_per_min for r in rows]
    assert gpm == sorted(gpm)
    assert sum(r.size for r in rows) == fitted.clustered_rows


def test_report_percentages(spark, small_dir, fitted):
    heroes = tables.heroes(spark, small_dir)
    report = C.role_shares(fitted, heroes).collect()
    _, labels, _, hero_ids = _arrays(fitted)
    per = Counter(zip(hero_ids, labels))
    totals = Counter(hero_ids)
    listed = {r.id for r in heroes.collect()}
    want = {}
    for (h, c), n in per.items():
        if h in listed:
            want[(h, ROLE_NAMES[c])] = int(np.floor(100.0 * n / totals[h] + 0.5))
    assert {(r.hero_id, r.predicted_role): r.percentage for r in report} == want
    names = [(r.localized_name, r.predicted_role) for r in report]
    assert names == sorted(names)


def test_assignments_cover_clustered_rows(spark, small_dir, fitted):
    got = C.role_assignments(fitted)
    assert got.count() == fitted.clustered_rows
    assert {r.predicted_role for r in got.select("predicted_role").distinct().collect()} == set(ROLE_NAMES)


def test_report_csv_has_header(spark, small_dir, scratch):
    out = os.path.join(scratch, "roles")
    result = roles.find_hero_roles(tables.matches(spark, small_dir), tables.heroes(spark, small_dir), report_csv=out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        assert fh.readline().strip() == "hero_id,localized_name,predicted_role,percentage"
    assert result.clustered_rows > 0


def test_scaled_and_winners_only_are_fixed_points(spark, small_dir):
    m = tables.matches(spark, small_dir)
    for rows, scale in ((C.clustered_rows(m, winners_only=True), False), (C.clustered_rows(m), True)):
        fit = C.fit_roles(rows, scale=scale)
        x, labels, centers, _ = _arrays(fit)
        nearest = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1).argmin(1)
        assert (nearest == labels).all()
        assert min(Counter(labels).values()) > 0


def test_one_cluster_per_hero_is_fixed_point(spark, small_dir):
    heroes_df = tables.heroes(spark, small_dir)
    k = heroes_df.count()
    fit = C.fit_roles(C.clustered_rows(tables.matches(spark, small_dir)), k=k)
    x, labels, centers, _ = _arrays(fit)
    assert len(centers) == k
    dist = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    assert (dist[np.arange(len(x)), labels] <= dist.min(1) + 1e-9).all()
    # After the last round the centres are their rows' means, or hardly move any more.
    means = np.array([x[labels == c].mean(0) if (labels == c).any() else centers[c] for c in range(k)])
    again = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1).min(1).sum()
    assert again > 0.995 * dist.min(1).sum()
    report = C.role_shares(fit, heroes_df, by_name=False)
    assert set(report.columns) == {"hero_id", "localized_name", "cluster", "percentage"}
    gpm = [r.gold_per_min for r in fit.centers.orderBy("cluster").collect()]
    assert gpm == sorted(gpm)


def test_centres_do_not_depend_on_partitions(spark, tiny_dir):
    rows = C.clustered_rows(tables.matches(spark, tiny_dir))
    fits = [C.fit_roles(rows.repartition(n)).centers.collect() for n in (1, 8, 16)]
    assert fits[0] == fits[1] == fits[2]


def test_a_constant_statistic_counts_for_nothing(spark, tiny_dir):
    rows = C.clustered_rows(tables.matches(spark, tiny_dir))
    same = F.transform("stats", lambda v, i: F.when(i == 1, F.lit(4.0)).otherwise(v))
    rows = rows.withColumn("stats", same).withColumn("features", array_to_vector("stats"))
    fit = C.fit_roles(rows, scale=True)
    assert fit.assigned.groupBy("cluster").count().count() == 3


def test_three_heroes_still_give_cluster_numbers(spark, tiny_dir):
    heroes = tables.heroes(spark, tiny_dir).limit(3)
    report = roles.find_hero_roles(tables.matches(spark, tiny_dir), heroes, k=heroes.count(), by_name=False).report
    assert report.columns == ["hero_id", "localized_name", "cluster", "percentage"]


def test_each_round_reads_the_blocks_one_by_one(spark):
    blocks = spark.sparkContext.parallelize([np.full((2, 6), float(n)).tobytes() for n in range(4)], 2)
    sums = C._sums(blocks, np.array([[0.0] * 6, [3.0] * 6]))
    assert sums.tolist() == [[2.0] * 6 + [4.0], [10.0] * 6 + [4.0]]


def test_blocks_hold_their_vectors_exactly_in_few_bytes():
    whole = np.arange(12.0).reshape(2, 6)
    for x, width in ((whole, 2), (whole + 70_000, 4), (whole / 2, 4), (whole / 3, 8), (whole + 2.0**40 + 0.5, 8)):
        (block,) = C._points([pa.RecordBatch.from_pydict({"x": pa.array(x.tolist())})])
        (row,) = block.to_pylist()
        assert len(row["points"]) == x.size * width
        assert C._doubles((row["points"], row["kind"])) == x.tobytes()


def test_late_rounds_read_only_the_rows_near_a_border(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(middle, 90, (4000, 6)).round() for middle in (0, 120, 300)])
    data = spark.createDataFrame([(r,) for r in x.tolist()], "features array<double>")
    want = x[:3]
    while True:
        near = ((x[:, None] - want) ** 2).sum(-1).argmin(1)
        means = np.array([x[near == c].mean(0) for c in range(3)])
        if np.allclose(means, want, rtol=1e-12):
            break
        want = means
    read, sums = [], C._sums

    def counted(blocks, centers):
        found = sums(blocks, centers)
        read.append(found[:, -1].sum())
        return found

    monkeypatch.setattr(C, "_sums", counted)
    got, sizes, converged = C.moved_centers(data, x[:3], max_iter=200, tol=0.0)
    assert np.allclose(got, want) and sizes.tolist() == np.bincount(near).tolist() and converged
    assert read[0] == len(x) and read[-1] < len(x) / 2


def test_the_random_start_is_the_one_mllib_draws(spark):
    x = np.random.default_rng(7).integers(0, 5000, (3000, 6)).astype(float)
    data = spark.createDataFrame([(r,) for r in x.tolist()], "x array<double>").select(array_to_vector("x").alias("features"))
    want = KMeans(k=5, seed=3, maxIter=0, initMode="random").fit(data).clusterCenters()
    got, _, _ = C.moved_centers(data, partial(C.random_vectors, k=5, seed=3), max_iter=0, tol=0.0)
    assert got.tolist() == np.array(want).tolist()


@pytest.mark.parametrize("copies", [1, 5])
def test_a_tie_goes_to_the_first_of_few_or_many_centres(spark, copies):
    centers = [[0.0, 0.0], [4.0, 0.0], [0.0, 8.0]] * copies
    rows = spark.createDataFrame([([2.0, 0.0],), ([3.0, 0.0],), ([0.0, 4.0],), ([1.0, 7.0],)], "stats array<double>")
    found = rows.select(C.nearest_center(F.col("stats"), centers).alias("n")).collect()
    assert [r.n for r in found] == [0, 1, 0, 2]
