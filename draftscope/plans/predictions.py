"""Win-prediction queries: perceptrons, naive Bayes and a random forest.

Each query builds labelled examples from the landed matches, fits on the
training side of the seeded match split and reports on the test side.
The ``predict_*`` analyses return an :class:`Evaluation`, which holds the
fitted model; the query functions return its report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftscope.operators import classifiers as C
from draftscope.operators import examples as E
from draftscope.schemas import ITEM_SLOTS
from draftscope.sources import tables


def predict_by_team(matches: DataFrame, heroes: DataFrame) -> C.Evaluation:
    """Perceptron (H, 10, 10, 2) on one team's heroes: does this team win?"""
    ex, h = E.team_vectors(matches, heroes)
    return C.evaluate(C.perceptron([h, 10, 10, 2]), ex, h)


def predict_by_both_teams(matches: DataFrame, heroes: DataFrame, radiant_wins_only: bool = False) -> C.Evaluation:
    """Perceptron (2H, 15, 2) on both teams' heroes: does the first team win?"""
    ex, h = E.matchup_examples(matches, heroes, radiant_wins_only=radiant_wins_only)
    return C.evaluate(C.perceptron([2 * h, 15, 2]), ex, h * 2)


def predict_by_both_teams_bayes(matches: DataFrame, heroes: DataFrame) -> C.Evaluation:
    """Multinomial naive Bayes on both teams' heroes."""
    ex, h = E.matchup_examples(matches, heroes)
    return C.evaluate(C.naive_bayes(), ex, h * 2)


def predict_by_items(matches: DataFrame, items: DataFrame) -> C.Evaluation:
    """Random forest on a player's six item slots: does the player's side win?"""
    ex, size = E.item_vectors(matches, items)
    return C.evaluate_forest(C.random_forest(size, most=len(ITEM_SLOTS)), ex)


def predict_win_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the one-team perceptron."""
    return predict_by_team(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir)).accuracy()


def predict_win_by_both_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the two-team perceptron."""
    return predict_by_both_teams(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir)).accuracy()


def predict_win_by_both_teams_radiant_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the two-team perceptron trained on Radiant wins only."""
    return predict_by_both_teams(
        tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir), radiant_wins_only=True
    ).accuracy()


def predict_win_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes prediction for every held-out mirrored example."""
    ev = predict_by_both_teams_bayes(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))
    return ev.predictions.select("match_id", "label", "prediction")


def score_holdout_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-team perceptron prediction for every held-out mirrored example."""
    ev = predict_by_both_teams(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir))
    return ev.predictions.select("match_id", "label", "prediction")


def predict_win_by_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the item forest."""
    return predict_by_items(tables.matches(spark, tables_dir), tables.item_catalog(spark, tables_dir)).test_error()
