"""Finds stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that is at least ``max(MIN_WORDS, REPEATS * q)`` words
long and that no neighbouring word extends.  Collapsing a text keeps the first
``q`` words of each run.

Periods are searched by scale.  At scale ``b`` texts are cut into blocks of
``b`` words, and a run with a period from ``b`` up to ``2 * b`` has a block that
occurs again, exactly one period later, in the two blocks' length that
follows it.  The sum of squared differences between a block and every such
place is a convolution, computed without rounding by number-theoretic
transforms; it is zero exactly where the block occurs.  Each distance found so
is then extended word by word in both directions.  Periods below
``FIRST_SCALE`` are few enough to compare words directly.

Defined results: null and empty texts have no words and no runs, and a null
text stays null.  Very long texts are searched whole, in time that grows a
little faster than their length.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftscope.llm.hashed_words import slices

MIN_WORDS, REPEATS = 6, 4
FIRST_SCALE = 16

# A prime with roots of unity of order 2**23, and a generator of its residues.
PRIME, GENERATOR = 998_244_353, 3
# Numbers transformed at once, so that they stay in the processor's cache.
BATCH = 1 << 14

RUN = "struct<start: bigint, length: bigint, period: bigint>"
RESULT = f"struct<text: string, n_words: bigint, runs: array<{RUN}>>"


def _reduced(values: np.ndarray) -> np.ndarray:
    return values - values // np.uint64(PRIME) * np.uint64(PRIME)


class Transform:
    """Number-theoretic transforms of rows of ``size`` numbers.

    Results are in bit-reversed order: even frequencies fill the first half.
    """

    def __init__(self, size: int):
        self.size = size
        self.inverse_size = np.uint64(pow(size, -1, PRIME))
        self.roots, self.inverse_roots = [], []
        half = size // 2
        while half:
            root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
            for roots, base in ((self.roots, root), (self.inverse_roots, pow(root, -1, PRIME))):
                powers = np.ones(1, dtype=np.uint64)
                while powers.size < half:
                    powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(base, powers.size, PRIME)))])
                roots.append(powers)
            half //= 2
        order = np.zeros(1, dtype=np.int64)
        while order.size < size:
            order = np.concatenate([order * 2, order * 2 + 1])
        #: Where the opposite of each frequency stands.
        self.opposite = order[-order % size]

    def forward(self, rows: np.ndarray) -> np.ndarray:
        x = rows
        for roots in self.roots:
            x = x.reshape(-1, 2, roots.size)
            low, high = x[:, 0], x[:, 1]
            out = np.empty_like(x)
            np.add(low, high, out=out[:, 0])
            out[:, 0] -= np.uint64(PRIME) * (out[:, 0] >= PRIME)
            out[:, 1] = _reduced((low + np.uint64(PRIME) - high) * roots)
            x = out
        return x.reshape(rows.shape)

    def inverse(self, rows: np.ndarray) -> np.ndarray:
        x = rows
        for roots in reversed(self.inverse_roots):
            x = x.reshape(-1, 2, roots.size)
            low, high = x[:, 0], _reduced(x[:, 1] * roots)
            out = np.empty_like(x)
            out[:, 0], out[:, 1] = low + high, low + np.uint64(PRIME) - high
            out -= np.uint64(PRIME) * (out >= PRIME)
            x = out
        return _reduced(x * self.inverse_size).reshape(rows.shape)


def repeated_blocks(words: np.ndarray, blocks: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks start that occur again ``scale`` to ``2 * scale - 1`` words later, and how much later.

    ``words`` reaches two blocks beyond the last one searched.  Words are told
    apart by a code small enough for exact sums, so some finds may be false.
    """
    transform = Transform(2 * scale)
    codes = (words[: (blocks + 2) * scale] % int((PRIME / scale) ** 0.5)).astype(np.uint64)
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * codes)])
    sums = squares[scale:] - squares[:-scale]
    starts, distances = [], []
    step = max(1, BATCH // (2 * scale))
    for first in range(0, blocks, step):
        n = min(step, blocks - first)
        padded = np.zeros((n + 2, 2 * scale), dtype=np.uint64)
        padded[:, :scale] = codes[first * scale : (first + n + 2) * scale].reshape(-1, scale)
        block = transform.forward(padded)
        # The two blocks that follow; moving the second by half a row turns the sign of odd frequencies.
        after, second = block[1:-1].copy(), block[2:]
        after[:, :scale] += second[:, :scale]
        after[:, scale:] += np.uint64(PRIME) - second[:, scale:]
        products = transform.inverse(_reduced(_reduced(after) * block[:-2, transform.opposite]))[:, :scale]
        at = (first + np.arange(n)) * scale
        differences = sums[at, None] + sums[at[:, None] + scale + np.arange(scale)]
        row, further = np.nonzero(_reduced(differences) == _reduced(2 * products))
        starts.append(at[row])
        distances.append(scale + further)
    return np.concatenate(starts), np.concatenate(distances)


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading words two stretches share."""
    done, width = 0, 16
    while done < left.size:
        differ = left[done : done + width] != right[done : done + width]
        if differ.any():
            return done + int(differ.argmax())
        done, width = done + width, 4 * width
    return left.size


class RunFinder:
    """Collects the runs of an array of words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.runs: dict[tuple[int, int], int] = {}

    def extend(self, starts: np.ndarray, distances: np.ndarray) -> None:
        """Extends repeated words to runs; of equal stretches the one with the first period stays."""
        words, done = self.words, {}
        for at, distance in zip(starts.tolist(), distances.tolist()):
            if at < done.get(distance, 0) or words[at] != words[at + distance]:
                continue
            end = at + _matching(words[at : words.size - distance], words[at + distance :])
            before = words[:at][::-1], words[distance : at + distance][::-1]
            start = at - _matching(*before)
            done[distance] = end
            length = end - start + distance
            if length >= max(MIN_WORDS, REPEATS * distance):
                self.runs.setdefault((start, length), distance)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which stretches lie within a run found so far; they repeat with its period and start no other run."""
        if not self.runs:
            return np.zeros(starts.size, dtype=bool)
        known = np.array(sorted(self.runs))
        reach = np.maximum.accumulate(known.sum(axis=1))
        at = np.searchsorted(known[:, 0], starts, side="right") - 1
        return (at >= 0) & (reach[np.maximum(at, 0)] >= ends)


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run of every text, in order."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")  # a scale looks at the texts long enough for it, which come first
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    longest = int(sizes.max(initial=0))
    # One word that occurs nowhere else ends each text, and more of them the array.
    begins = np.concatenate([[0], np.cumsum(sizes[order] + 1)])
    words = np.empty(int(begins[-1]) + 3 * longest + FIRST_SCALE, dtype=np.int64)
    inside = np.ones(int(begins[-1]), dtype=bool)
    inside[begins[1:] - 1] = False
    words[: inside.size][inside] = np.fromiter(
        map(numbers.__getitem__, chain.from_iterable(texts[i] for i in order)), dtype=np.int64, count=int(sizes.sum())
    )
    others = np.concatenate([np.flatnonzero(~inside), np.arange(inside.size, words.size)])
    words[others] = len(numbers) + np.arange(others.size)

    finder = RunFinder(words)
    for distance in range(1, FIRST_SCALE):
        least = max(MIN_WORDS, REPEATS * distance)
        searched = int(begins[np.searchsorted(-sizes[order], -least, side="right")])
        # The repeated part of a run holds two neighbouring multiples of half its length.
        width = (least - distance + 1) // 2
        at = np.arange(0, searched, width)
        same = at[words[at] == words[at + distance]]
        same = same[words[same + width - 1] == words[same + width - 1 + distance]]
        finder.extend(same, np.full(same.size, distance))
    scale = FIRST_SCALE
    while REPEATS * scale <= longest:
        searched = int(begins[np.searchsorted(-sizes[order], -REPEATS * scale, side="right")])
        starts, distances = repeated_blocks(words, -(-searched // scale), scale)
        new = ~finder.covered(starts, starts + distances + scale)
        finder.extend(starts[new], distances[new])
        scale *= 2

    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in sorted(finder.runs.items()):
        text = int(np.searchsorted(begins, start, side="right")) - 1
        found[order[text]].append((start - int(begins[text]), length, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that only repeat the first period of a run, joined by one space."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _searched(texts: pa.Array) -> pa.Array:
    raw = [(t or "").encode() for t in texts.to_pylist()]
    out = []
    for first, last in slices(raw):
        words = [text.split() for text in raw[first:last]]
        out += [
            (collapsed(own, runs).decode(), len(own), [dict(zip(("start", "length", "period"), run)) for run in runs])
            for own, runs in zip(words, find_runs(words))
        ]
    text, n_words, runs = zip(*out) if out else ((), (), ())
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    missing = texts.is_null().to_numpy(zero_copy_only=False)
    return pa.StructArray.from_arrays(
        [pa.array(text, pa.string(), mask=missing), pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(run))],
        names=["text", "n_words", "runs"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc`` (the row as it was) and ``result``: the collapsed ``text``, ``n_words`` and ``runs`` in order."""
    search = F.arrow_udf(_searched, RESULT)
    return docs.select(F.struct("*").alias("doc")).select("doc", search("doc.text").alias("result"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter
    period; without runs the four columns that describe it are null.
    """
    rows = collapse_runs(docs.select("doc_id", "text")).select("doc.doc_id", "result.*")
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, F.lit("\n")).otherwise(F.lit("")))
    return rows.withColumn("longest", longest).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )
