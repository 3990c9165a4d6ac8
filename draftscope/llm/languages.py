"""Language identification by prediction by partial matching (PPM).

Every language gets a context tree over bytes: how often each byte followed
each context of up to three bytes in that language's texts.  A text costs,
in a language, the exact number of bits an arithmetic coder with those
frozen statistics would spend on it; the cheapest language wins.  A byte
that never followed the longest known context is coded as an escape to the
next shorter one, whose distribution then leaves out the bytes the longer
context had already offered.

Defined results: a null text, or one without a letter, is ``und`` with score
0, and so is every text where no language could be learned.  Equal costs go
to the first language by name.  Rows that share an id are read one by one;
repeated rows count each time when learning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.llm import hashed_words
from draftscope.llm.toxicity import fold
from draftscope.sources.tables import read_table

UNDETERMINED = "und"
# Bounds of the sample a model learns from: about so many texts a language,
# of each no more than this many characters.
MAX_TEXTS = 2_000
MAX_TEXT_CHARS = 20_000
# A three-byte context must have been seen this often to be kept.
MIN_SEEN = 8
# Line ends stand before every text, so no text's first bytes have a neighbour's as context.
GAP = b"\n\n\n"


@dataclass
class ContextTrees:
    """Code lengths in bits of all languages.

    ``symbol`` maps a byte to its class, ``node`` three classes to the
    deepest known context.  ``cell`` has the row in ``bits`` of every context
    and next class, or -1 if no language saw them together: then the escape
    of the context is paid and the ``shorter`` context codes the class.
    ``bits`` and ``escapes`` have a column for each language.
    """

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    cell: np.ndarray
    bits: np.ndarray
    shorter: np.ndarray
    escapes: np.ndarray

    @classmethod
    def without_languages(cls) -> ContextTrees:
        none, zero = np.zeros((1, 0), np.float32), np.zeros(1, np.int32)
        return cls([], np.zeros(256, np.int32), zero, zero[:, None], none, zero, none)

    def cost(self, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Bits of each class after its context, in every language."""
        row = self.cell[context, symbol]
        out = self.bits[row]
        # Few classes are new to their context in all languages.
        left = np.flatnonzero(row < 0)
        out[left] = 0
        context = context[left]
        while left.size:
            out[left] += self.escapes[context]
            context = self.shorter[context]
            row = self.cell[context, symbol[left]]
            known = row >= 0
            out[left[known]] += self.bits[row[known]]
            left, context = left[~known], context[~known]
        return out


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of the texts behind gaps, and where each text starts and ends."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(lengths + len(GAP))
    data = hashed_words.lowered(np.frombuffer(GAP + GAP.join(texts) + GAP, dtype=np.uint8))
    return data, ends - lengths, ends


def byte_runs(texts: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs: ``lang``, ``run``, ``n``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), dtype=object), batch.column(1).to_pylist()
            for lang in sorted(set(langs)):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                for first, last in hashed_words.slices(own):
                    data, _, _ = _joined(own[first:last])
                    d = data.astype(np.int64)
                    runs, n = np.unique(d[:-3] << 24 | d[1:-2] << 16 | d[2:-1] << 8 | d[3:], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * runs.size, pa.string()), pa.array(runs), pa.array(n.astype(np.int64))],
                        names=["lang", "run", "n"],
                    )

    return (
        texts.select("lang", F.col("text").cast("binary").alias("text"))
        .mapInArrow(counted, "lang string, run long, n long")
        .groupBy("lang", "run").agg(F.sum("n").alias("n"))
    )


def _blend(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Next-byte probabilities of contexts, given those of the next shorter ones, and the factor of unseen bytes.

    Escapes take a share that grows with the number of different bytes seen;
    it is spread over the unseen bytes as the shorter context has them.
    """
    total = counts.sum(axis=1, keepdims=True)
    seen = counts > 0
    kinds = seen.sum(axis=1, keepdims=True)
    rest = np.where(seen, 0, lower)
    left = rest.sum(axis=1, keepdims=True)
    escape = np.where(left > 0, np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0), 0.0)
    factor = escape / np.maximum(left, 1e-300)
    return np.where(seen, (1 - escape) * counts / np.maximum(total, 1), factor * rest), factor[:, 0]


def fit(texts: DataFrame, max_texts: int = MAX_TEXTS) -> ContextTrees:
    """Context trees of every non-null ``lang``, from about ``max_texts`` texts each."""
    known = texts.where("lang is not null and text != ''").select(
        "doc_id", "lang", F.substring("text", 1, MAX_TEXT_CHARS).alias("text")
    )
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return ContextTrees.without_languages()
    share = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, max_texts / n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    runs = byte_runs(sample).toPandas()
    if runs.empty:
        return ContextTrees.without_languages()
    return _trees(runs["lang"].to_numpy(), runs["run"].to_numpy(np.int64), runs["n"].to_numpy(np.float64))


def _trees(lang: np.ndarray, run: np.ndarray, n: np.ndarray) -> ContextTrees:
    languages = sorted(set(lang))
    # Classes of bytes: 0 for those the sample lacks, then one for each byte.
    symbol = np.zeros(256, dtype=np.int32)
    seen = np.unique(np.append(run & 0xFF, 10))
    symbol[seen] = np.arange(1, seen.size + 1)
    k = seen.size + 1
    a, b, c, d = (symbol[run >> shift & 0xFF].astype(np.int64) for shift in (24, 16, 8, 0))
    pair, triple = b * k + c, (a * k + b) * k + c
    pairs = np.unique(pair)
    totals = np.bincount(triple, n, minlength=k**3)
    triples = np.flatnonzero(totals >= MIN_SEEN)
    # Contexts are numbered: one byte, then two, then three.
    by_pair = np.tile(np.arange(k, dtype=np.int32), k)
    by_pair[pairs] = k + np.arange(pairs.size)
    node = np.tile(by_pair, k)
    node[triples] = k + pairs.size + np.arange(triples.size)
    shorter = np.concatenate([np.zeros(k), pairs % k, by_pair[triples % (k * k)]]).astype(np.int32)
    triple_row = np.full(k**3, -1, dtype=np.int32)
    triple_row[triples] = np.arange(triples.size)
    rows = triple_row[triple].astype(np.int64), np.searchsorted(pairs, pair)
    # Cells that some language fills; those of one-byte contexts all count, so an escape ends there at the latest.
    cell = np.full((shorter.size, k), -1, dtype=np.int32)
    cell[:k] = 0
    cell[k + rows[1], d] = 0
    deep = rows[0] >= 0
    cell[k + pairs.size + rows[0][deep], d[deep]] = 0
    filled = np.flatnonzero(cell.ravel() == 0)
    cell.ravel()[filled] = np.arange(filled.size)
    bits = np.empty((filled.size, len(languages)), dtype=np.float32)
    escapes = np.zeros((shorter.size, len(languages)), dtype=np.float32)
    for i, name in enumerate(languages):
        own = lang == name

        def table(row: np.ndarray, size: int) -> np.ndarray:
            kept = own & (row >= 0)
            return np.bincount(row[kept] * k + d[kept], n[kept], minlength=size * k).reshape(size, k)

        every = np.bincount(d[own], n[own], minlength=k) + 1.0
        one, _ = _blend(table(c, k), np.tile(every / every.sum(), (k, 1)))
        two, after_two = _blend(table(rows[1], pairs.size), one[pairs % k])
        three, after_three = _blend(table(rows[0], triples.size), np.concatenate([one, two])[by_pair[triples % (k * k)]])
        bits[:, i] = -np.log2(np.concatenate([one, two, three]).ravel()[filled])
        # A context that leaves no byte over is never escaped from.
        escapes[k:, i] = -np.log2(np.maximum(np.concatenate([after_two, after_three]), 1e-300))
    return ContextTrees(languages, symbol, node, cell, bits, shorter, escapes)


def code_lengths(trees: ContextTrees, texts: list[bytes]) -> np.ndarray:
    """Bits that each text takes in each language."""
    out = np.zeros((len(texts), len(trees.languages)))
    k = round(trees.node.size ** (1 / 3))
    for first, last in hashed_words.slices(texts):
        data, start, end = _joined(texts[first:last])
        s = trees.symbol[data]
        context = trees.node[(s[:-3] * k + s[1:-2]) * k + s[2:-1]]
        cost = trees.cost(context, s[3:])
        full = np.flatnonzero(end > start)
        edges = np.stack([start[full], end[full]], axis=1).ravel() - 3
        if full.size:
            out[first + full] = np.add.reduceat(cost, edges, axis=0, dtype=np.float64)[::2]
    return out


def identify(texts: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` of the winner.

    ``score`` is the winner's posterior probability with equal priors.
    """
    shared = texts.sparkSession.sparkContext.broadcast(trees)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            data, lettered = batch.column(1).to_pylist(), np.array(batch.column(2).to_pylist(), dtype=bool)
            lettered &= bool(trees.languages)
            names = np.full(len(data), UNDETERMINED, dtype=object)
            score, density = np.zeros(len(data)), np.zeros(len(data))
            if lettered.any():
                bits = code_lengths(trees, data)
                best = bits.argmin(axis=1)
                least = bits.min(axis=1)
                names = np.where(lettered, np.array(trees.languages, dtype=object)[best], UNDETERMINED)
                score = np.where(lettered, 1 / np.exp2(least[:, None] - bits).sum(axis=1), 0.0)
                density = np.where(lettered, least / np.maximum([len(t) for t in data], 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(density)],
                names=["doc_id", "lang_pred", "score", "bits_per_byte"],
            )

    text = F.coalesce(F.col("text"), F.lit(""))
    return texts.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("text"),
        text.rlike(r"\p{L}").alias("lettered"),
    ).mapInArrow(identified, "doc_id long, lang_pred string, score double, bits_per_byte double")


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside fold 2 of 4."""
    documents = read_table(spark, tables_dir, "documents")
    trees = fit(documents.where(fold(F.col("doc_id"), 4) != 2))
    found = identify(documents, trees)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")
