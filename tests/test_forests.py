"""The count forest on made-up counts whose labels follow a known rule."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from draftscope.operators.forests import CountForest, Trees, _above, _reached


def _examples(spark, n=4000):
    draw = np.random.default_rng(5)
    rows = []
    for i, counts in enumerate(draw.integers(0, 4, (n, 4)).tolist()):
        held = [(j, float(c)) for j, c in enumerate(counts) if c]
        label = float(counts[0] > 1 or (counts[1] == 0 and counts[2] == 3))
        rows.append((i, label, [j for j, _ in held], [c for _, c in held]))
    return spark.createDataFrame(rows, "match_id long, label double, indices array<int>, values array<double>")


def test_forest_learns_thresholds_and_absent_features(spark):
    examples = _examples(spark).repartition(3, "match_id").sortWithinPartitions("match_id")
    model = CountForest(4, 3, trees=24, depth=6).fit(examples)
    scored = model.transform(examples)
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0
    again = CountForest(4, 3, trees=24, depth=6).fit(examples)
    assert (model.trees.threshold == again.trees.threshold).all() and (model.trees.share == again.trees.share).all()


def test_first_split_is_the_best_of_all_thresholds(spark):
    examples = _examples(spark).where("match_id < 1000").coalesce(1)
    # With one feature, only its thresholds 0, 1 and 2 compete.
    one = examples.select(
        "match_id", F.when(F.exists("indices", lambda i: i == 0), F.array(F.lit(0))).otherwise(F.expr("array()")).alias("indices"),
        F.when(F.exists("indices", lambda i: i == 0), F.slice("values", 1, 1)).otherwise(F.expr("cast(array() as array<double>)")).alias("values"),
        "label",
    )
    trees = CountForest(1, 3, trees=8, depth=1).fit(one).trees
    assert (trees.threshold == 1).all() and (trees.share[:, 1] < 0.3).all() and (trees.share[:, 2] == 1).all()


def test_forest_of_one_label_and_of_empty_examples(spark):
    examples = _examples(spark, 50).withColumn("label", F.lit(1.0)).withColumn("indices", F.expr("cast(array() as array<int>)"))
    examples = examples.withColumn("values", F.expr("cast(array() as array<double>)"))
    scored = CountForest(4, 3, trees=4, depth=3).fit(examples).transform(examples)
    assert {r.prediction for r in scored.collect()} == {1.0}


def test_rows_reach_the_node_that_their_counts_lead_to():
    draw, depth = np.random.default_rng(7), 5
    counts = draw.integers(0, 4, (100, 9)) * draw.integers(0, 2, (100, 9))
    feature, threshold = draw.integers(0, 9, (1, 31)), draw.choice([0, 1, 2, 255], (1, 31))
    row, index = np.nonzero(counts)
    above = _above(row, index, counts[row, index], len(counts), 9, 3)
    got = _reached(above, Trees(feature, threshold, None).columns(9, 3)[0], depth, len(counts))
    for held, place in zip(counts, got):
        node = 0
        for _ in range(depth):
            node = 2 * node + 1 + int(held[feature[0, node]] > threshold[0, node])
        assert node == place + 31
