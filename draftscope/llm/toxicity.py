"""Toxicity of whole texts by multiple-instance learning over sentences.

A text is a bag of sentences.  Each sentence with a telling word gets a
probability from a logistic model over hashed words, any other has none, so
that long clean texts stay clean; the text's probability is their noisy-or,
``1 - prod(1 - p)``: one toxic sentence makes a toxic text.  The sentence
model is trained from labels of whole texts only, and then names the
sentences that offend.

Defined results: a null or empty text, or one without words, scores 0.
Labels that are null are left out; a document labelled both ways counts as
toxic.  Without both kinds of labelled text every score is 0.  Rows with a
null id are scored like any other.  Repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.llm import hashed_words
from draftscope.sources.tables import read_table

# Bound on the labelled texts a model is fitted on, per class, and on the
# length of a text taken for fitting (longer ones are scored all the same).
MAX_EXAMPLES = 3_000
MAX_EXAMPLE_CHARS = 20_000
# Standard errors by which a feature must favour toxic texts to get a weight.
MIN_EVIDENCE = 4.0

SCORED = (
    "doc_id long, score double, predicted int, "
    "offending array<struct<start:int,end:int,score:double>>"
)


@dataclass
class SentenceModel:
    """Weights by hashed feature, and the intercept of a sentence."""

    weights: np.ndarray
    intercept: float


def fold(doc_id: Column, folds: int) -> Column:
    """Split number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def examples(texts: DataFrame, labels: DataFrame, per_class: int = MAX_EXAMPLES) -> DataFrame:
    """A bounded sample of labelled texts: ``text``, ``toxic``.

    Takes the ``per_class`` labels with the smallest hashed ids of each class
    (fewer, where texts are missing or longer than ``MAX_EXAMPLE_CHARS``).
    """
    marked = (
        labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    order = F.xxhash64("doc_id")
    taken = None
    for value in (0, 1):
        part = marked.where(F.col("toxic") == value).orderBy(order, "doc_id").limit(per_class)
        taken = part if taken is None else taken.unionByName(part)
    # At most 2 * per_class rows, so broadcasting them is bounded.  One text is taken of an id that many rows share.
    return (
        texts.select("doc_id", "text")
        .where(F.length("text").between(1, MAX_EXAMPLE_CHARS))
        .join(F.broadcast(taken), "doc_id")
        .groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )


def fit(sample: DataFrame, rounds: int = 120, rate: float = 0.15, decay: float = 1e-4) -> SentenceModel:
    """Fits the sentence model on ``text`` and ``toxic`` of a bounded sample.

    The executors turn the texts into hashed words; the gradient steps run
    over those numbers, a few million at most.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in hashed_words.slices(texts):
                w = hashed_words.words(texts[first:last])
                yield pa.RecordBatch.from_arrays([
                    pa.array([np.stack([w.text, w.sentence]).astype(np.int32).tobytes()]),
                    pa.array([w.features.tobytes()]),
                    pa.array([np.array(toxic[first:last], dtype=np.float64).tobytes()]),
                ], names=["place", "features", "toxic"])

    rows = (
        sample.select(F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
        .mapInArrow(hashed, "place binary, features binary, toxic binary").collect()
    )
    text, sentence, features, toxic = [], [], [], []
    n_texts = n_sentences = 0
    for row in sorted(rows, key=lambda r: bytes(r.features)):
        place = np.frombuffer(row.place, dtype=np.int32).reshape(2, -1)
        label = np.frombuffer(row.toxic)
        text.append(place[0] + n_texts)
        sentence.append(place[1] + n_sentences)
        features.append(np.frombuffer(row.features, dtype=np.int32).reshape(-1, hashed_words.N_FEATURES))
        toxic.append(label)
        n_texts += label.size
        n_sentences += int(place[1].max(initial=-1)) + 1
    size = 1 << hashed_words.BITS
    y = np.concatenate(toxic) if toxic else np.zeros(0)
    if not 0 < y.sum() < y.size:
        return SentenceModel(np.zeros(size, dtype=np.float32), -np.inf)
    return _descend(np.concatenate(text), np.concatenate(sentence), np.concatenate(features), y, rounds, rate, decay)


def _telling(text: np.ndarray, features: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Features found in clearly more toxic than clean texts.

    Compares the two shares of texts that hold a feature, in units of the
    standard error of their difference; ``MIN_EVIDENCE`` must be reached.
    """
    size = 1 << hashed_words.BITS
    n_toxic, n_clean = y.sum(), (1 - y).sum()
    in_toxic, in_clean = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    # A few texts at a time, since all pairs of text and feature take much memory.
    edges = np.searchsorted(text, np.arange(0, y.size + 250, 250))
    for a, b in zip(edges, edges[1:]):
        pairs = np.unique(text[a:b, None].astype(np.int64) * size + features[a:b])
        held, toxic = pairs % size, y[pairs // size] > 0
        in_toxic += np.bincount(held[toxic], minlength=size)
        in_clean += np.bincount(held[~toxic], minlength=size)
    share = (in_toxic + in_clean + 1) / (n_toxic + n_clean + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    return np.flatnonzero((in_toxic / n_toxic - in_clean / n_clean) / error >= MIN_EVIDENCE)


def _descend(text, sentence, features, y, rounds, rate, decay) -> SentenceModel:
    """Full-batch Adam on the noisy-or likelihood."""
    size = 1 << hashed_words.BITS
    chosen = _telling(text, features, y)
    column = np.full(size, chosen.size, dtype=np.int32)
    column[chosen] = np.arange(chosen.size)
    word, kind = np.nonzero(column[features] < chosen.size)
    entry = column[features[word, kind]]
    # Only sentences with a telling word take part.
    _, first_word, place = np.unique(sentence[word], return_index=True, return_inverse=True)
    text_of = text[word[first_word]]
    # The intercept is fitted like a weight; both classes weigh the same.
    theta = np.zeros(chosen.size + 1)
    theta[-1] = -4.0
    balance = np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        z = np.bincount(place, theta[entry], minlength=text_of.size) + theta[-1]
        clean = np.exp(np.bincount(text_of, -np.logaddexp(0, z), minlength=y.size))
        pull = np.where(y > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0) * balance
        by_sentence = pull[text_of] * _logistic(z)
        gradient = np.append(np.bincount(entry, by_sentence[place], minlength=chosen.size), by_sentence.sum())
        gradient[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(size, dtype=np.float32)
    weights[chosen] = theta[:-1]
    return SentenceModel(weights, float(theta[-1]))


def _logistic(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def _judged(texts: list[bytes], model: SentenceModel, threshold: float) -> tuple[np.ndarray, list[list[dict]]]:
    """The score of each text and its sentences that reach ``threshold``."""
    scores, offending = np.zeros(len(texts)), [[] for _ in texts]
    for first, last in hashed_words.slices(texts):
        w = hashed_words.words(texts[first:last])
        if not w.start.size or model.intercept == -np.inf:
            continue
        starts = np.flatnonzero(np.concatenate([[True], w.sentence[1:] != w.sentence[:-1]]))
        z = np.add.reduceat(model.weights[w.features].sum(axis=1, dtype=np.float64), starts)
        z = np.where(z != 0, z + model.intercept, -np.inf)
        text = w.text[starts]
        scores[first:last] = -np.expm1(np.bincount(text, -np.logaddexp(0, z), minlength=last - first))
        p = _logistic(z)
        hits = np.flatnonzero(p >= threshold)
        if hits.size:
            points = np.cumsum((w.data & 0xC0) != 0x80)
            ends = np.append(starts[1:], w.start.size) - 1
            base = points[w.offsets[text[hits]] - 1]
            begin, end = points[w.start[starts[hits]] - 1] - base, points[w.end[ends[hits]] - 1] - base
            for i, a, b, q in zip(first + text[hits], begin, end, p[hits]):
                offending[i].append({"start": int(a), "end": int(b), "score": float(q)})
    return np.clip(scores, 0.0, 1.0) + 0.0, offending  # no negative zeros


def score(texts: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` and the offending sentences.

    ``offending`` lists the sentences whose own probability reaches
    ``threshold`` as code point ranges of the text, from the first to the
    last word of the sentence.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = _judged(batch.column(1).to_pylist(), shared.value, threshold)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(offending, spans)],
                names=["doc_id", "score", "predicted", "offending"],
            )

    return texts.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(scored, SCORED)


def without_toxic(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(_judged([(text or "").encode() for text in texts], shared.value, 2.0)[0])

    return docs.where(F.pandas_udf(probability, "double")(docs["text"]) < 0.5)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document, learning from four fifths of the labelled ones.

    Documents of fold 0 of 5 are held out: their labels are never used.
    """
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = fit(examples(documents, labels))
    scored = score(documents, model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted", "offending")
