"""A random forest over sparse counts, for tables with many rows and trees.

Every tree draws its rows anew (a Poisson weight for each row), every node
considers a random set of features of the usual size, the square root of
their number, and takes the threshold with the largest fall of the Gini
impurity.  Each count is a candidate threshold, so nothing is binned.

The trees grow level by level, all at once.  In one pass over the rows each
task sends them down the trees so far and counts, for the nodes they reach,
labels by feature and value.  Spark adds the counts up by tree and finds each
tree's splits; only those reach the driver.  As an example has few features
that are not zero, only these are looked up; zeros are what remains.

A task sends a block of rows down a tree together: the rows of a node are a
set of bits, which the bits of the rows above its threshold cut in two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, factorial, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Examples that are sent down a tree together; what is computed of them should fit a core's cache.
BLOCK_ROWS = 1 << 14
_BLOCK = "partition int, block int, labels binary, rows binary, filled binary, indices binary, counts binary"
_SPLITS = "tree int, feature binary, threshold binary, wins binary, totals binary"


@dataclass
class Trees:
    """Complete binary trees: the children of node i are 2i + 1 (count <= threshold) and 2i + 2.

    A node that is not split sends every row to the left.
    """

    feature: np.ndarray          # tree x inner node
    threshold: np.ndarray        # tree x inner node
    share: np.ndarray            # tree x node: share of label 1

    def columns(self, size: int, most: int) -> np.ndarray:
        """For each inner node, the number of the row set (see :func:`_above`) that goes to the right."""
        return np.where(self.threshold == 255, size * most, self.feature * most + self.threshold)


def _above(row: np.ndarray, index: np.ndarray, value: np.ndarray, rows: int, size: int, most: int) -> np.ndarray:
    """Sets of rows as bits: set ``feature * most + threshold`` has those with a larger count, the last one none."""
    width = -(-rows // 64) * 64
    counts = np.zeros((size, width), dtype=np.uint8)
    counts[index, row] = value
    sets = np.zeros((size * most + 1, width // 8), dtype=np.uint8)
    for threshold in range(most):
        held = np.flatnonzero(np.bincount(index[value > threshold], minlength=size))
        sets[held * most + threshold] = np.packbits(counts[held] > threshold, axis=1)
    return sets.view(np.uint64)


def _reached(above: np.ndarray, columns: np.ndarray, depth: int, rows: int) -> np.ndarray:
    """The place in level ``depth`` that each row reaches in the tree with these ``columns``."""
    inside = np.full((1, above.shape[1]), ~np.uint64(0))
    place = np.zeros(rows, dtype=np.int32)
    for level in range(depth):
        nodes = 2**level
        right = above.take(columns[nodes - 1 : 2 * nodes - 1], axis=0, mode="clip")
        right &= inside
        place += place
        place += np.unpackbits(np.bitwise_or.reduce(right, axis=0).view(np.uint8), count=rows)
        if level + 1 < depth:
            inside ^= right
            inside = np.stack([inside, right], axis=1).reshape(2 * nodes, -1)
    return place


def _flat(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of examples, each column as bytes.

    ``rows`` lists the examples of a block, those with most features first.
    Then come the first feature of each, the second of each that has two, and
    so on; ``filled`` tells how many examples have a first, a second, ...
    """
    partition, number, waiting = TaskContext.get().partitionId(), 0, []

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        lengths = rows["indices"].value_lengths().to_numpy(zero_copy_only=False)
        order = np.argsort(-lengths, kind="stable").astype(np.int32)
        begins, filled = (np.cumsum(lengths) - lengths)[order], np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        entries = np.concatenate([begins[:n] + i for i, n in enumerate(filled)] or [begins[:0]])
        columns = {
            "labels": rows["label"].to_numpy(zero_copy_only=False).astype(np.uint8),
            "rows": order, "filled": filled.astype(np.int32),
            "indices": _flat(rows["indices"], np.int32)[entries], "counts": _flat(rows["values"], np.uint8)[entries],
        }
        return pa.RecordBatch.from_pydict({
            "partition": pa.array([partition], pa.int32()), "block": pa.array([number], pa.int32()),
            **{name: pa.array([column.tobytes()], pa.binary()) for name, column in columns.items()},
        })

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
            yield block()
            number, waiting = number + 1, []
    if waiting:
        yield block()


def _poisson_table() -> np.ndarray:
    """A Poisson draw of mean 1 for each number of 16 bits."""
    shares = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
    return np.searchsorted(shares, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class CountForest:
    """Settings of the forest; ``most`` is the largest count that an example can hold (at most 254)."""

    size: int
    most: int
    trees: int = 256
    depth: int = 10
    seed: int = 1234

    def fit(self, examples: DataFrame) -> "CountForestModel":
        """Fits ``label`` (0 or 1) by the counts in ``indices`` and ``values``.

        The same rows in the same partitions and order give the same forest.
        """
        inner = 2**self.depth - 1
        grown = Trees(
            np.zeros((self.trees, inner), np.int64), np.full((self.trees, inner), 255, np.uint8),
            np.zeros((self.trees, 2 * inner + 1)),
        )
        blocks = examples.select("label", "indices", "values").mapInArrow(_packed, _BLOCK)
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            open_nodes, totals = np.ones((self.trees, 1), dtype=bool), None
            for level in range(self.depth):
                open_nodes, totals = self._grow(blocks, grown, level, open_nodes, totals)
                if not open_nodes.any():
                    grown.share[:, inner:] = _leaves(grown.share, level + 1, self.depth)
                    break
        finally:
            blocks.unpersist()
        return CountForestModel(self, grown)

    def _grow(
        self, blocks: DataFrame, grown: Trees, level: int, open_nodes: np.ndarray, totals: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Splits the open nodes of ``level``, which have ``totals`` of each label (below the root).

        Returns which nodes below them are open, and the totals of those.
        """
        nodes, first = 2**level, 2**level - 1
        chosen = ceil(sqrt(self.size))
        draw = np.random.default_rng([self.seed, level])
        features = np.stack([
            draw.random((nodes, self.size), dtype=np.float32).argpartition(chosen - 1, axis=1)[:, :chosen]
            for _ in range(self.trees)
        ]).astype(np.int32)
        shared = blocks.sparkSession.sparkContext.broadcast(
            (grown.columns(self.size, self.most), features, open_nodes, totals)
        )
        counted = blocks.mapInArrow(self._counter(shared, level), "tree int, cells binary")
        splits = counted.groupBy("tree").applyInArrow(self._splitter(shared, level), _SPLITS).collect()
        shared.destroy()
        below, labels = np.zeros((self.trees, nodes, 2), dtype=bool), np.zeros((self.trees, nodes, 2, 2))
        for s in splits:
            wins, totals = (np.frombuffer(s[c]).reshape(nodes, 2) for c in ("wins", "totals"))
            threshold = np.frombuffer(s["threshold"], np.uint8)
            split = threshold < 255
            grown.feature[s["tree"], first : first + nodes] = np.frombuffer(s["feature"], np.int64)
            grown.threshold[s["tree"], first : first + nodes] = threshold
            before = grown.share[s["tree"], first : first + nodes]
            if level == 0 and not split[0]:
                before = wins[:, 0] / np.maximum(totals[:, 0], 1)
            share = np.where(split[:, None], wins / np.maximum(totals, 1), before[:, None])
            grown.share[s["tree"], 2 * first + 1 : 2 * first + 1 + 2 * nodes] = share.ravel()
            below[s["tree"]] = split[:, None] & (wins > 0) & (wins < totals)
            labels[s["tree"]] = np.stack([totals - wins, wins], axis=-1)
        return below.reshape(self.trees, 2 * nodes), labels.reshape(self.trees, 2 * nodes, 2)

    def _counter(self, shared, level: int):
        size, most, trees, seed = self.size, self.most, self.trees, self.seed
        nodes, chosen = 2**level, ceil(sqrt(self.size))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            columns, features, open_nodes, _ = shared.value
            # Each tree's labels at the root, then its labels by node, chosen feature and count.
            cells = np.zeros((trees, 2 + 2 * nodes * chosen * most), dtype=np.int32)
            first = 2 + (2 * np.arange(nodes)[:, None] * chosen + np.arange(chosen)) * most
            poisson, seen = _poisson_table().astype(np.int32), False
            for batch in batches:
                for b in batch.to_pylist():
                    seen = True
                    label, rows = np.frombuffer(b["labels"], np.uint8), np.frombuffer(b["rows"], np.int32)
                    index, value = np.frombuffer(b["indices"], np.int32), np.frombuffer(b["counts"], np.uint8)
                    filled = np.frombuffer(b["filled"], np.int32)
                    place = np.concatenate([np.arange(n) for n in filled] or [np.arange(0)])
                    above = _above(place, index, value, rows.size, size, most)
                    index, row = index.astype(np.int64), rows.take(place)
                    offset = label.take(row) * np.int32(chosen * most) + value - 1
                    draw = np.random.default_rng([seed, b["partition"], b["block"]])
                    ends, at, cell = np.cumsum(filled), np.empty_like(index), np.empty(index.size, np.int32)
                    for tree in range(trees):
                        drawn = draw.integers(0, 1 << 16, label.size, dtype=np.uint16)
                        if level == 0:
                            cells[tree, :2] += np.bincount(label, poisson.take(drawn), 2).astype(np.int32)
                        # The first cell of each node and chosen feature; 0 for the features not chosen.
                        cell_of, among = np.zeros((nodes, size), dtype=np.int32), np.flatnonzero(open_nodes[tree])
                        cell_of[among[:, None], features[tree, among]] = first[among]
                        node = _reached(above, columns[tree], level, rows.size) * np.int64(size)
                        for n, end in zip(filled, ends):
                            np.add(node[:n], index[end - n : end], out=at[end - n : end])
                        cell_of.ravel().take(at, mode="clip", out=cell)
                        hit = np.flatnonzero(cell != 0)
                        np.add.at(cells[tree], cell.take(hit) + offset.take(hit), poisson.take(drawn.take(row.take(hit))))
            if seen:
                for tree in range(trees):
                    yield pa.RecordBatch.from_pydict({
                        "tree": pa.array([tree], pa.int32()), "cells": pa.array([cells[tree].tobytes()], pa.binary()),
                    })

        return count

    def _splitter(self, shared, level: int):
        most, nodes, chosen = self.most, 2**level, ceil(sqrt(self.size))

        def split(parts: pa.Table) -> pa.Table:
            _, features, open_nodes, totals = shared.value
            tree = parts["tree"][0].as_py()
            cells = np.zeros(2 + 2 * nodes * chosen * most)
            for part in parts["cells"]:
                cells += np.frombuffer(part.as_buffer(), np.int32)
            total = (cells[:2] if level == 0 else totals[tree]).reshape(nodes, 2, 1, 1)
            held = cells[2:].reshape(nodes, 2, chosen, most)
            # Labels with a count above each threshold from 0 on, and the rest.
            right = held[..., ::-1].cumsum(axis=-1)[..., ::-1]
            left = total - right
            n_left, n_right, n = left.sum(axis=1), right.sum(axis=1), total.sum(axis=1)
            # The fall of the Gini impurity, but for a factor and a term that are the node's.
            with np.errstate(divide="ignore", invalid="ignore"):
                score = (left**2).sum(axis=1) / n_left + (right**2).sum(axis=1) / n_right
                score -= (total**2).sum(axis=1) / n
            score = np.where((n_left > 0) & (n_right > 0), score, -1).reshape(nodes, -1)
            best, every = score.argmax(axis=1), np.arange(nodes)
            good = open_nodes[tree] & (score[every, best] > 1e-9 * np.maximum(n.ravel(), 1))
            slot, threshold = best // most, best % most
            both = np.stack([left[every, :, slot, threshold], right[every, :, slot, threshold]], axis=1)
            both[~good] = np.stack([total[~good, :, 0, 0], np.zeros((int((~good).sum()), 2))], axis=1)
            return pa.table({
                "tree": pa.array([tree], pa.int32()),
                "feature": pa.array([np.where(good, features[tree][every, slot], 0).astype(np.int64).tobytes()], pa.binary()),
                "threshold": pa.array([np.where(good, threshold, 255).astype(np.uint8).tobytes()], pa.binary()),
                "wins": pa.array([both[..., 1].tobytes()], pa.binary()),
                "totals": pa.array([both.sum(axis=-1).tobytes()], pa.binary()),
            })

        return split


def _leaves(share: np.ndarray, level: int, depth: int) -> np.ndarray:
    """The shares of ``level`` handed down to the last level."""
    return np.repeat(share[:, 2**level - 1 : 2 ** (level + 1) - 1], 2 ** (depth - level), axis=1)


@dataclass
class CountForestModel:
    """A fitted forest."""

    settings: CountForest
    trees: Trees

    def transform(self, examples: DataFrame) -> DataFrame:
        """Adds ``prediction``: the label with the larger mean share in the leaves, ties to 0."""
        size, most, depth = self.settings.size, self.settings.most, self.settings.depth
        leaves = self.trees.share[:, 2**depth - 1 :]
        shared = examples.sparkSession.sparkContext.broadcast((self.trees.columns(size, most), leaves))

        def predict(indices: pd.Series, values: pd.Series) -> pd.Series:
            if not len(indices):
                return pd.Series([], dtype=float)
            row = np.repeat(np.arange(len(indices)), indices.map(len))
            index, value = np.concatenate(indices.to_list()).astype(np.int64), np.concatenate(values.to_list())
            above = _above(row, index, value, len(indices), size, most)
            columns, shares = shared.value
            share = np.zeros(len(indices))
            for column, leaf in zip(columns, shares):
                share += leaf.take(_reached(above, column, depth, len(indices)))
            return pd.Series((share > len(shares) / 2).astype(float))

        return examples.withColumn("prediction", F.pandas_udf(predict, "double")("indices", "values"))
