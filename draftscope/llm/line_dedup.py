"""Removes lines that other documents already hold.

Two Bloom filters are built over the hashed lines of all documents: one of
the lines met once, one of those met again.  Every task fills its own pair;
pairs merge bit by bit (a bit set once in two tasks counts as met again), so
no repeat can be missed.  Only lines in the second filter move between
machines, where they are compared in full and the smallest document id that
holds each is found.

A line's key is the line without white space at both ends and with A-Z
lower-cased.  Keys of at least ``MIN_KEY`` code points found in two or more
documents stay in the smallest ``doc_id`` only, with all their lines there.

Defined results: a null or empty text is one empty line.  A document with a
null id keeps all its lines and counts for no other one.  Repeated rows of a
document are one document, and each loses the same lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.session import checkpoint_root
from draftscope.sources.tables import read_table

MIN_KEY = 10
SPACE = b" \t\n\x0b\x0c\r"
# Bits of a filter for each line, and its largest size: 2**30 bits, 128 MB.
# A filter at its bound marks more lines as suspects; results stay the same.
BITS_PER_LINE = 12
MAX_FILTER_BITS = 1 << 30
HASHES = 3
SEGMENT = 1 << 16


def line_keys(text: bytes) -> list[bytes]:
    """The key of every line of a text."""
    return [line.strip(SPACE).lower() for line in text.split(b"\n")]


def _counts(key: bytes) -> bool:
    """Whether a key has ``MIN_KEY`` code points."""
    return len(key) >= 4 * MIN_KEY or len(key) >= MIN_KEY and len(key.decode("utf-8", "replace")) >= MIN_KEY


def _distinct_keys(text: bytes) -> list[bytes]:
    return [key for key in dict.fromkeys(line_keys(text)) if _counts(key)]


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter positions of each hash, one row per hash."""
    step = hashes >> np.uint64(32) | np.uint64(1)
    return (hashes[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) & np.uint64(bits - 1)


def _set(filter_: np.ndarray, positions: np.ndarray) -> None:
    flat = positions.ravel()
    np.bitwise_or.at(filter_, flat >> np.uint64(3), np.left_shift(1, flat & np.uint64(7)).astype(np.uint8))


def _has(filter_: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (filter_[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def repeat_filter(docs: DataFrame) -> np.ndarray:
    """The filter of lines met in more than one document, as packed bits."""
    lines = docs.agg(F.sum(F.size(F.split("text", "\n"))).alias("n")).first().n or 1
    bits = min(MAX_FILTER_BITS, 1 << max(16 + 3, int(lines * BITS_PER_LINE - 1).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            found = [key for text in batch.column(0).to_pylist() for key in _distinct_keys(text)]
            hashes, n = np.unique(_hashes(found), return_counts=True)
            positions = _positions(hashes, bits)
            _set(again, positions[(n > 1) | _has(once, positions)])
            _set(once, positions)
        yield from _segments(range(bits // 8 // SEGMENT), once.reshape(-1, SEGMENT), again.reshape(-1, SEGMENT))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                once, again = (np.frombuffer(zlib.decompress(x), np.uint8) for x in packed)
                if segment in merged:
                    before, twice = merged[segment]
                    once, again = before | once, twice | again | before & once
                merged[segment] = once, again
        if merged:
            yield from _segments(merged, *zip(*merged.values()))

    schema = "segment int, once binary, again binary"
    parts = (
        docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(fill, schema)
        .repartition("segment").mapInArrow(merge, schema).select("segment", "again")
    )
    out = np.zeros((bits // 8 // SEGMENT, SEGMENT), np.uint8)
    for row in parts.toLocalIterator():
        out[row.segment] = np.frombuffer(zlib.decompress(row.again), np.uint8)
    return out.ravel()


def _segments(numbers, once, again) -> Iterator[pa.RecordBatch]:
    """Filter segments that have bits, compressed, a few at a time."""
    rows = [(i, zlib.compress(bytes(a), 1), zlib.compress(bytes(b), 1)) for i, a, b in zip(numbers, once, again) if np.any(a)]
    for i in range(0, len(rows), 256):
        columns = list(zip(*rows[i : i + 256]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
            names=["segment", "once", "again"],
        )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``keys``: the lines each document has to give up."""
    checkpoint_root(docs.sparkSession)  # names the shared folder before the first checkpoint
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = shared.value
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = _distinct_keys(text)
                ids += [doc_id] * len(own)
                keys += own
            if keys:
                kept = np.flatnonzero(_has(again, _positions(_hashes(keys), again.size * 8)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in kept], pa.int64()), pa.array([keys[i] for i in kept], pa.binary())],
                    names=["doc_id", "key"],
                )

    held = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(suspects, "doc_id long, key binary")
    # Written out, the repeated lines are an input like any other, and Spark can split the join at a very common line.
    first = (
        held.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").select("key", "first").checkpoint()
    )
    return (
        held.join(first, "key").where("doc_id > first")
        .groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    )


def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, dropped):
        lines = (text or "").split("\n")
        if keys is None or not len(keys):
            rows.append((text, len(lines), 0))
            continue
        keys = set(map(bytes, keys))
        kept = [line for line, key in zip(lines, line_keys(text.encode())) if key not in keys]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc`` (the row as it was) and ``result``: ``text``, ``n_lines``, ``n_dropped``."""
    rows = docs.select(F.struct("*").alias("doc"))
    dropped = repeated_lines(docs).select(F.col("doc_id").alias("id"), "keys")
    return rows.join(dropped, F.col("doc.doc_id") == F.col("id"), "left").select(
        "doc", F.pandas_udf(_without, "text string, n_lines long, n_dropped long")("doc.text", "keys").alias("result")
    )


def with_unique_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that earlier documents hold; ``n_chars``, where present, follows the text."""
    cleaned = drop_repeated_lines(docs)
    new = {"text": F.col("result.text"), "n_chars": F.length("result.text").cast("long")}
    return cleaned.select([new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many it loses, and a digest of what stays."""
    cleaned = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc.doc_id", "result.n_lines", "result.n_dropped",
        F.sha2(F.coalesce("result.text", F.lit("")), 256).alias("kept_sha256"),
    )
