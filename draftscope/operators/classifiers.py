"""Win-prediction models over labelled count vectors.

Examples carry ``match_id``, ``label`` and a sparse ``features`` vector.
They are split by a seeded hash of ``match_id`` (see
:func:`draftscope.operators.teams.in_train`), so both examples of a match
land on the same side and the split does not depend on partitioning.
The examples are built once and checkpointed to the shared checkpoint folder,
which both the fit and the scoring read.  Training input is cached for the
iterative solvers and released after the fit; scoring and metrics stay lazy
DataFrame plans, and the size of the test side is counted while scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier, NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftscope.functions.vectors import with_sparse_features
from draftscope.operators.forests import CountForest
from draftscope.operators.teams import in_train
from draftscope.session import checkpoint_root, settled

# Rows of a training partition: perceptrons unfold every vector, to about 2 KB for two teams.
DENSE_ROWS = 100_000


@dataclass
class Evaluation:
    """A fitted model, its held-out predictions and the size of the training side."""

    model: object
    predictions: DataFrame       # test examples with ``prediction``
    n_train: int

    def accuracy(self) -> DataFrame:
        """One row: ``n_train``, ``n_test`` and held-out ``accuracy``."""
        return self.predictions.agg(
            F.lit(self.n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        )

    def test_error(self) -> DataFrame:
        """One row: ``n_train``, ``n_test`` and held-out ``test_error``."""
        return self.predictions.agg(
            F.lit(self.n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("test_error"),
        )


def split(
    examples: DataFrame, seed: int = 1234, train_percent: int = 70, by_match: bool = True
) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` by the seeded hash of ``match_id``.

    ``by_match=False`` uses a seeded ``randomSplit`` per row instead, which
    can put the two examples of one match on different sides and depends on
    partitioning; it exists for comparison with per-row splitting.
    """
    if not by_match:
        train, test = examples.randomSplit([train_percent / 100.0, 1 - train_percent / 100.0], seed)
        return train, test
    side = in_train("match_id", seed, train_percent)
    return examples.where(side), examples.where(~side)


def evaluate(estimator, examples: DataFrame, size: int, seed: int = 1234) -> Evaluation:
    """Vectorises, splits, fits ``estimator`` on the training side and scores the rest."""
    checkpoint_root(examples.sparkSession)  # names the shared folder before the first checkpoint
    train, test = split(examples.checkpoint(), seed)
    # Sorted by all that tells examples apart, so that equal tables give equal models.
    train = settled(train, "match_id", "label", "indices", "values", rows_per_partition=DENSE_ROWS)
    train = with_sparse_features(train, size)
    train = train.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train = train.count()
        model = estimator.fit(train)
    finally:
        train.unpersist()
    return Evaluation(model, model.transform(with_sparse_features(test, size)), n_train)


def evaluate_forest(forest: CountForest, examples: DataFrame, seed: int = 1234) -> Evaluation:
    """Like :func:`evaluate`, for a forest, which reads the counts as they are."""
    checkpoint_root(examples.sparkSession)
    train, test = split(examples.checkpoint(), seed)
    model = forest.fit(settled(train, "match_id", "label", "indices", "values"))
    return Evaluation(model, model.transform(test), train.count())


def perceptron(layers: list[int], seed: int = 1234, block_size: int = 64, tol: float = 1e-4, max_iter: int = 100):
    return MultilayerPerceptronClassifier(
        layers=layers, blockSize=block_size, seed=seed, tol=tol, maxIter=max_iter,
        featuresCol="features", labelCol="label",
    )


def naive_bayes(smoothing: float = 1.0):
    """Multinomial naive Bayes; exact ties go to class 0."""
    return NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label")


def random_forest(size: int, most: int, trees: int = 256, depth: int = 10, seed: int = 1234) -> CountForest:
    """Two-class forest on ``size`` count features, none above ``most``."""
    return CountForest(size, most, trees=trees, depth=depth, seed=seed)
