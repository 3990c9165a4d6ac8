"""Near-duplicate texts by SimHash fingerprints compared around anchor points.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints at
most ``MAX_BITS`` bits apart are linked.  Links are found around anchors, the
code words of two binary Golay codes over the first 46 bits: every 23-bit
word is within three bits of exactly one code word.  A fingerprint lives at
the anchor of its two halves and is also sent to every smaller anchor within
the covering radius plus the threshold, so any two fingerprints close enough
meet at the smaller of their two anchors.  Exact copies share a fingerprint
and travel once.

Defined results: a null, empty or blank text has fingerprint zero and links
like any other; a text of fewer words than a shingle is one shingle.  Rows
with a null id get a fingerprint and no component.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.llm.components import connected_components
from draftscope.session import checkpoint_root
from draftscope.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# The binary Golay code: 23 bits, generated by x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, radius 3.
WIDTH, RADIUS, GENERATOR = 23, 3, 0b101011100011
HALF = (1 << WIDTH) - 1


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit as most of its shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [m for m in _spaces(joined)] + [len(joined)]
    starts = [0] + [e + 1 for e in ends[:-1]]
    digest = xxhash.xxh64_digest
    if len(words) <= shingle:
        hashes = digest(joined, SEED)
    else:
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :])])
    n = len(hashes) // 8
    # Counted in stretches, so that very long texts need little memory.
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 19):
        rows = np.frombuffer(hashes[i : i + (1 << 19)], dtype=np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def _spaces(joined: bytes) -> list[int]:
    return [m.start() for m in re.finditer(b" ", joined)]


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(hashed, "doc_id long, fingerprint long")


@cache
def _cosets(max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Error patterns of up to ``RADIUS + max_bits`` bits, by syndrome.

    Returns the syndrome of each single bit, the patterns sorted by syndrome,
    each pattern's bits beyond the radius, and where each syndrome begins.
    """
    single = np.zeros(WIDTH, dtype=np.int64)
    for bit in range(WIDTH):
        rest = 1 << bit
        while rest.bit_length() >= GENERATOR.bit_length():
            rest ^= GENERATOR << rest.bit_length() - GENERATOR.bit_length()
        single[bit] = rest
    patterns, beyond = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    for weight in range(1, RADIUS + max_bits + 1):
        grown = patterns[-1][:, None] | 1 << np.arange(WIDTH)
        fresh = (patterns[-1][:, None] >> np.arange(WIDTH)) == 0  # only bits above the highest one set
        patterns.append(grown[fresh])
        beyond.append(np.full(patterns[-1].size, max(0, weight - RADIUS)))
    pattern, extra = np.concatenate(patterns), np.concatenate(beyond)
    syndrome = _syndromes(pattern, single)
    order = np.argsort(syndrome, kind="stable")
    return single, pattern[order], extra[order], np.searchsorted(syndrome[order], np.arange(2**11 + 1))


def _syndromes(words: np.ndarray, single: np.ndarray) -> np.ndarray:
    out = np.zeros(words.size, dtype=np.int64)
    for bit in range(WIDTH):
        out ^= np.where(words >> bit & 1, single[bit], 0)
    return out


def anchors(values: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where fingerprints are compared: their index, the anchor, and whether they live there.

    Lists each fingerprint's own anchor and the smaller ones within reach.
    """
    single, pattern, extra, begin = _cosets(max_bits)
    index = np.arange(values.size)
    place, spent = np.zeros(values.size, dtype=np.int64), np.zeros(values.size, dtype=np.int64)
    home = np.zeros(values.size, dtype=np.int64)
    for shift in (0, WIDTH):
        half = (values >> shift) & HALF
        syndrome = _syndromes(half, single)
        first, n = begin[syndrome[index]], np.diff(begin)[syndrome[index]]
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        index, place, spent, home = (np.repeat(x, n) for x in (index, place, spent, home))
        spent = spent + extra[entry]
        code = half[index] ^ pattern[entry]
        place = place | code << shift
        own = np.zeros(values.size, dtype=np.int64)
        own[index[extra[entry] == 0]] = code[extra[entry] == 0]
        home = home | own[index] << shift
        near = spent <= max_bits
        index, place, spent, home = index[near], place[near], spent[near], home[near]
    kept = place <= home
    return index[kept], place[kept], (place == home)[kept]


def links(groups: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of different fingerprints within ``max_bits`` bits.

    ``groups`` has ``fingerprint`` and ``doc_id``, one row per fingerprint;
    the result has the two ids.
    """
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for i in range(0, values.size, 2_000):
                index, anchor, home = anchors(values[i : i + 2_000], max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(values[i + index]), pa.array(ids[i + index]), pa.array(home)],
                    names=["anchor", "fingerprint", "doc_id", "home"],
                )

    near = groups.select("fingerprint", "doc_id").mapInArrow(
        placed, "anchor long, fingerprint long, doc_id long, home boolean"
    )
    here, there = near.where("home").alias("here"), near.alias("there")
    return here.join(
        there,
        (F.col("here.anchor") == F.col("there.anchor"))
        & (F.bit_count(F.col("here.fingerprint").bitwiseXOR(F.col("there.fingerprint"))) <= max_bits)
        & (~F.col("there.home") | (F.col("here.fingerprint") < F.col("there.fingerprint"))),
    ).select(F.col("here.doc_id").alias("a"), F.col("there.doc_id").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id linked in any number of steps."""
    checkpoint_root(docs.sparkSession)
    hashed = fingerprints(docs, shingle).checkpoint()
    groups = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").checkpoint()
    found = connected_components(links(groups, max_bits))
    named = groups.join(found, groups.doc_id == found.id, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return hashed.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: the smallest id of each group stays, as do rows without an id.

    Rows that share an id are one document.  It goes only if each of its texts
    has a near-duplicate with a smaller id.
    """
    extra = (
        near_duplicates(docs).groupBy(F.col("doc_id").alias("extra_id"))
        .agg(F.max("component_id").alias("component_id")).where("component_id < extra_id")
    )
    return docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, as hexadecimal digits, and group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
