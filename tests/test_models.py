"""Classifiers: naive Bayes against a direct computation, split invariants,
and held-out accuracy on the planted signal of the larger tables."""

from __future__ import annotations

import hashlib

import numpy as np

from draftscope.operators import classifiers as C
from draftscope.operators import examples as E
from draftscope.plans import predictions, teams
from draftscope.sources import tables


def test_split_follows_md5_bucket(spark, small_dir):
    for r in teams.match_split(spark, small_dir).collect():
        digest = hashlib.md5(f"1234:{r.match_id}".encode()).hexdigest()
        bucket = int(digest[:8], 16) % 100
        assert (r.bucket, r.in_train) == (bucket, bucket < 70)


def test_no_match_on_both_sides(spark, small_dir):
    ex, _ = E.matchup_examples(tables.matches(spark, small_dir), tables.heroes(spark, small_dir))
    train, test = C.split(ex)
    assert train.select("match_id").intersect(test.select("match_id")).count() == 0
    assert train.count() + test.count() == ex.count()


def test_naive_bayes_matches_direct_computation(spark, small_dir):
    m, h = tables.matches(spark, small_dir), tables.heroes(spark, small_dir)
    ev = predictions.predict_by_both_teams_bayes(m, h)
    ex, hh = E.matchup_examples(m, h)
    size = 2 * hh
    train, test = C.split(ex)

    def dense(rows):
        x = np.zeros((len(rows), size))
        for i, r in enumerate(rows):
            x[i, list(r.indices)] = list(r.values)
        return x, np.array([r.label for r in rows])

    xt, yt = dense(train.collect())
    log_theta = []
    log_prior = []
    for c in (0.0, 1.0):
        sums = xt[yt == c].sum(0)
        log_theta.append(np.log((sums + 1.0) / (sums.sum() + size)))
        log_prior.append(np.log((yt == c).mean()))
    rows = test.collect()
    xs, _ = dense(rows)
    scores = xs @ np.array(log_theta).T + np.array(log_prior)
    want = {(r.match_id, r.label): float(scores[i, 1] > scores[i, 0]) for i, r in enumerate(rows)}
    got = {(r.match_id, r.label): r.prediction for r in ev.predictions.collect()}
    assert got == want


def test_perceptrons_beat_floors(spark, large_dir):
    m, h = tables.matches(spark, large_dir), tables.heroes(spark, large_dir)
    both = predictions.predict_by_both_teams(m, h)
    r = both.accuracy().first()
    assert r.n_train >= 10_000 and r.accuracy > 0.62
    one = predictions.predict_by_team(m, h).accuracy().first()
    assert one.n_train >= 10_000 and one.accuracy > 0.55
    radiant = predictions.predict_by_both_teams(m, h, radiant_wins_only=True).accuracy().first()
    assert radiant.n_train >= 10_000 and radiant.accuracy > 0.60
    scored = both.predictions.select("match_id", "label", "prediction")
    assert scored.count() == r.n_test
    assert {x.prediction for x in scored.select("prediction").distinct().collect()} <= {0.0, 1.0}


def test_item_forest_beats_floor(spark, large_dir):
    r = predictions.predict_by_items(tables.matches(spark, large_dir), tables.item_catalog(spark, large_dir)).test_error().first()
    assert r.n_train >= 10_000 and r.test_error < 0.40


def test_reported_sizes_are_those_of_the_split(spark, small_dir):
    m, h = tables.matches(spark, small_dir), tables.heroes(spark, small_dir)
    ex, size = E.matchup_examples(m, h)
    ev = C.evaluate(C.naive_bayes(), ex, 2 * size)
    right = ev.predictions.where("prediction = label").count()
    sides = teams.match_split(spark, small_dir).join(ex, "match_id").groupBy("in_train").count().collect()
    n = {r.in_train: r["count"] for r in sides}
    assert ev.accuracy().first() == (n[True], n[False], right / n[False])
    assert ev.test_error().first() == (n[True], n[False], (n[False] - right) / n[False])


def test_forest_error_is_that_of_its_predictions(spark, tiny_dir):
    ex, size = E.item_vectors(tables.matches(spark, tiny_dir), tables.item_catalog(spark, tiny_dir))
    ev = C.evaluate_forest(C.random_forest(size, most=6, trees=8, depth=3), ex)
    train, test = C.split(ex)
    wrong = ev.predictions.where("prediction <> label").count()
    assert ev.test_error().first() == (train.count(), test.count(), wrong / test.count())


def test_team_vector_counts_sum_to_team_size(spark, odd_dir):
    m, h = tables.matches(spark, odd_dir), tables.heroes(spark, odd_dir)
    listed = {r.id for r in h.collect()}
    teams_ = {(r.match_id, r.label): sum(1 for x in r.herolist if x in listed)
              for r in teams.teams_by_outcome(spark, odd_dir).collect()}
    vectors = {(r.match_id, r.label): sum(r.values) for r in E.team_vectors(m, h)[0].collect()}
    assert vectors == teams_
