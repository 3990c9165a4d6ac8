"""Weights documents so that the corpus meets target shares of its domains.

Membership is soft.  A classifier learned from a labelled table gives every
document a probability for each domain.  The rates (how often a document
should occur) then minimise the squared gaps between the expected tokens of
every domain and its target, each relative to the domain's present size, by
projected gradient descent with rates of at least 0.  Descent ends when the
targets are met or the gaps shrink no more; what remains is returned.

A rate follows from the document's own probabilities and the few numbers per
domain that each step broadcasts, so a step is one scan that returns one
number per domain, and nothing per document is kept between steps.

Defined results: null, empty and blank texts have no tokens, the average
probabilities and so a rate like any other.  A repeated row counts each time,
and its copies get the same rate.  A domain without expected tokens cannot be
met and is left out.  Without labelled texts all rates are 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.session import checkpoint_root
from draftscope.sources.tables import read_table

# Bounds of the labelled sample the classifier is fitted on.
MAX_EXAMPLES = 6_000
MAX_EXAMPLE_CHARS = 20_000
# Gaps below the tolerance are met; descent ends after so many steps in a row without a hundredth less.
TOLERANCE, PROGRESS, PATIENCE = 1e-3, 0.01, 10
N_FEATURES = 256 + 3
# Low-quality text may make up at most this share of the mixed corpus.
LOW_QUALITY = "low quality"
LOW_QUALITY_SHARE = 0.03
# A language's tokens follow its present ones to this power, which lifts small languages; no text is wanted more often than MAX_REPEATS.
EVENNESS = 0.8
MAX_REPEATS = 4.0

# Shares of the present tokens, or a function from every domain's present tokens to the wanted ones.
Targets = Mapping[str, float] | Callable[[dict[str, float]], dict[str, float]]


@dataclass
class DomainModel:
    """Softmax regression on the scaled features of a text."""

    domains: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        z = np.column_stack([(features - self.mean) / self.scale, np.ones(len(features))]) @ self.weights
        p = np.exp(z - z.max(axis=1, keepdims=True, initial=-np.inf))
        return p / p.sum(axis=1, keepdims=True)


def text_features(text: bytes) -> tuple[int, np.ndarray]:
    """Tokens (words between white space) and features of a text.

    Features: the root of each byte's share, and the shares of capitals, of
    words that repeat the word before, and of distinct words.
    """
    words = text.split()
    out = np.zeros(N_FEATURES)
    if words:
        data = np.frombuffer(text, dtype=np.uint8)
        counts = np.bincount(data, minlength=256)
        out[:256] = np.sqrt(counts / data.size)
        out[256] = counts[65:91].sum() / data.size
        out[257] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        out[258] = len(set(words)) / len(words)
    return len(words), out


def fit(texts: DataFrame, labelled: DataFrame, rounds: int = 300) -> DomainModel:
    """A classifier of the ``domain`` in ``labelled`` (``doc_id``, ``domain``).

    Uses the ``MAX_EXAMPLES`` labelled ids with the smallest hashes, and one
    text of each.
    """
    taken = (
        labelled.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    )

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py())[1].astype(np.float32).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["domain", "features"])

    rows = (
        texts.select("doc_id", "text").where(F.length("text").between(1, MAX_EXAMPLE_CHARS))
        .join(F.broadcast(taken), "doc_id")  # at most MAX_EXAMPLES rows
        .groupBy("doc_id", "domain").agg(F.min("text").alias("text"))
        .select("domain", F.col("text").cast("binary").alias("text"))
        .mapInArrow(featured, "domain string, features binary").collect()
    )
    rows.sort(key=lambda r: (r.domain, bytes(r.features)))
    domains = sorted({r.domain for r in rows})
    if not domains:
        return DomainModel([], np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros((N_FEATURES + 1, 0)))
    x = np.stack([np.frombuffer(r.features, dtype=np.float32) for r in rows]).astype(np.float64)
    y = np.array([domains.index(r.domain) for r in rows])
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 0.01)
    x = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    truth = np.eye(len(domains))[y]
    weights = np.zeros((x.shape[1], len(domains)))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        z = x @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        gradient = x.T @ (p / p.sum(axis=1, keepdims=True) - truth) / len(x) + 1e-3 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return DomainModel(domains, mean, scale, weights)


def memberships(texts: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``tokens`` and ``posteriors`` (in the order of ``model.domains``)."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1_000):
                part = batch.slice(i, 1_000)
                tokens, features = zip(*[text_features(text.as_py()) for text in part.column(1)])
                posteriors = shared.value.posteriors(np.stack(features))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(tokens, pa.int64()), pa.array(list(posteriors), pa.list_(pa.float64()))],
                    names=["doc_id", "tokens", "posteriors"],
                )

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
        classified, "doc_id long, tokens long, posteriors array<double>"
    )


def _rates(posteriors: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The rates after a number of steps, each one a push per domain."""
    rate = np.ones(len(posteriors))
    for push in steps:
        rate = np.maximum(0.0, rate - posteriors @ push)
    return rate


def _rows(posteriors: pa.Array, domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy(zero_copy_only=False).reshape(-1, domains)


def totals(members: DataFrame, steps: np.ndarray, domains: int) -> np.ndarray:
    """Expected tokens of each domain at the rates that ``steps`` lead to."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(domains)
        for batch in batches:
            p = _rows(batch.column(1), domains)
            total += (_rates(p, steps) * batch.column(0).to_numpy()) @ p
        yield pa.RecordBatch.from_arrays([pa.array(range(domains), pa.int32()), pa.array(total)], names=["domain", "tokens"])

    rows = (
        members.select("tokens", "posteriors").mapInArrow(summed, "domain int, tokens double")
        .groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect()
    )
    out = np.zeros(domains)
    for row in rows:
        out[row.domain] = row.tokens
    return out


def by_shares(present: Mapping[str, float], shares: Mapping[str, float]) -> dict[str, float]:
    """Wanted tokens for target shares; domains without one split the rest in their present proportions."""
    total = sum(present.values())
    rest = sum(n for d, n in present.items() if d not in shares)
    left = max(0.0, total - sum(shares.get(d, 0.0) * total for d in present))
    return {d: shares[d] * total if d in shares else n / max(rest, 1e-9) * left for d, n in present.items()}


def balanced(present: Mapping[str, float]) -> dict[str, float]:
    """Wanted tokens of every language and of low-quality text.

    Low-quality text above its largest share goes and all languages grow in its place.  Smaller languages grow
    further, by ``EVENNESS``.  No language shrinks, and a corpus in one language with little low-quality text stays as it is.
    """
    languages = {d: n for d, n in present.items() if d != LOW_QUALITY}
    if not sum(languages.values()):
        return dict(present)
    most, low = max(languages.values()), present.get(LOW_QUALITY, 0.0)
    kept = min(low, LOW_QUALITY_SHARE * sum(present.values()))
    grown = 1 + (low - kept) / sum(languages.values())
    wanted = {d: grown * min(n**EVENNESS * most ** (1 - EVENNESS), MAX_REPEATS * n) for d, n in languages.items()}
    return wanted | ({LOW_QUALITY: kept} if LOW_QUALITY in present else {})


def solve(members: DataFrame, domains: list[str], targets: Targets) -> tuple[np.ndarray, np.ndarray]:
    """The steps that bring the domains to their targets, and the gaps that remain.

    A gap is what a domain has beyond its target, relative to its present tokens.
    """
    k = len(domains)
    present = totals(members, np.zeros((0, k)), k)
    held = dict(zip(domains, map(float, present)))
    wanted = targets(held) if callable(targets) else by_shares(held, targets)
    goal, size = np.array([wanted[d] for d in domains]), np.maximum(present, 1e-9)

    def gaps(tokens: np.ndarray) -> np.ndarray:
        return np.where(present > 0, (tokens - goal) / size, 0.0)

    steps, gap = np.zeros((0, k)), gaps(present)
    best, remaining = steps, gap
    length, idle = 1.0, 0
    while np.abs(remaining).max() >= TOLERANCE and idle < PATIENCE:
        push = length * gap
        steps = np.vstack([steps, push])
        after = gaps(totals(members, steps, k))
        # The next step is as long as the last one's effect suggests (Barzilai and Borwein).
        effect = present @ (push * (gap - after))
        length = float(present @ push**2 / effect) if effect > 0 else 1.0
        gap = after
        idle = 0 if np.abs(gap).max() < (1 - PROGRESS) * np.abs(remaining).max() else idle + 1
        if np.abs(gap).max() < np.abs(remaining).max():
            best, remaining = steps, gap
    return best, remaining


def document_rates(texts: DataFrame, labelled: DataFrame, targets: Targets) -> DataFrame:
    """``doc_id``, ``tokens``, ``rate``, ``copies``, ``memberships`` and ``gaps`` of every document.

    ``copies`` is the rate rounded up or down by the hash of the id, so that
    it equals the rate on average and never changes between runs.  ``gaps``
    tells, alike in every row, how far each domain stays above (or, negative,
    below) its target, relative to its present tokens.
    """
    checkpoint_root(texts.sparkSession)
    model = fit(texts, labelled)
    domains = model.domains
    remaining = np.zeros(len(domains))
    if not domains:
        members = memberships(texts, model).withColumn("rate", F.lit(1.0))
    else:
        members = memberships(texts, model).checkpoint()
        steps, remaining = solve(members, domains, targets)

        def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rates = _rates(_rows(batch.column(2), len(domains)), steps)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates)], names=[*batch.schema.names, "rate"])

        members = members.mapInArrow(rated, "doc_id long, tokens long, posteriors array<double>, rate double")
    names = F.array(*[F.lit(d) for d in domains]).cast("array<string>")
    even = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return members.select(
        "doc_id", "tokens", "rate", F.floor(F.col("rate") + even).cast("int").alias("copies"),
        F.map_from_arrays(names, "posteriors").alias("memberships"),
        F.map_from_arrays(names, F.array(*[F.lit(float(g)) for g in remaining]).cast("array<double>")).alias("gaps"),
    )


def resampled(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with every row as often as ``copies`` says; rows without an id stay once."""
    copies = rates.where("doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"))
    return (
        rows.join(copies, F.col("doc.doc_id") == F.col("doc_id"), "left")
        .select("doc", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))))
        .select("doc.*")
    )


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Domains of the labelled documents: their language, or low quality."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return documents.select("doc_id", "lang").join(known, "doc_id").select(
        "doc_id", F.when(F.col("quality") == 0, F.lit(LOW_QUALITY)).otherwise(F.col("lang")).alias("domain")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all documents for a corpus of balanced languages with little low-quality text."""
    documents = read_table(spark, tables_dir, "documents")
    labelled = labelled_domains(documents, read_table(spark, tables_dir, "labels"))
    return document_rates(documents, labelled, balanced)
