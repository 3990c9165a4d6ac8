"""Removes passages that documents with smaller ids already hold.

A phrase is ``PHRASE`` consecutive words of one document.  Words covered by a
phrase that also starts in a document with a smaller id go; what counts is the
input, not what is left of it.

Documents are dealt into shards of about ``SHARD_CHARS`` characters.  Three
steps follow, all over the same shuffled texts:

1. Each phrase has an anchor, the smallest hash among its runs of ``ANCHOR``
   words, so that equal phrases have equal anchors.  Shards exchange their
   anchors, about one for five words, and learn which occur elsewhere.
2. For phrases with such an anchor, shards exchange hashes and learn the first
   document that holds each.  This confirms the recurring phrases.
3. Each shard compiles its recurring phrases, read at one place each, into
   Aho-Corasick automata of bounded size and runs all its documents through
   them, which finds every other place.

A shard sends each hash once however many of its documents share it, so a
phrase that a third of all documents hold is no larger than another.

Defined results: a null text stays null and has no words.  A document with a
null id keeps all its words and counts for no other one.  Rows that share an
id are separate texts of one document and take nothing from each other.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftscope.sources.tables import read_table

PHRASE = 13
ANCHOR = 6
SHARD_CHARS = 4_000_000
SHARDS_PER_BUCKET = 8
# Phrases of one automaton, and characters that stand for one of its words.
AUTOMATON_PHRASES = 1 << 15
DIGITS = 2

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShardTexts:
    """The documents of one shard, in an order that depends on the rows alone."""

    def __init__(self, docs: pa.Table):
        rows = docs["doc"].combine_chunks()
        ids, texts = rows.field("doc_id").to_pylist(), rows.field("text").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] or ""))
        self.rows = rows.take(pa.array(order, pa.int64()))
        self.has_id = np.array([ids[i] is not None for i in order], dtype=bool)
        self.ids = np.array([ids[i] or 0 for i in order], dtype=np.int64)
        self.words = [(texts[i] or "").encode().split() for i in order]
        self.begins = np.cumsum([0, *map(len, self.words)])
        self.row_of_word = np.repeat(np.arange(len(order)), np.diff(self.begins))

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, anchor and hash of every phrase of the documents with an id."""
        words = chain.from_iterable(self.words)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=self.begins[-1])
        n = hashes.size - PHRASE + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        runs = _mixed(_rolling(hashes, ANCHOR))
        anchor = runs[:n].copy()
        for i in range(1, PHRASE - ANCHOR + 1):
            np.minimum(anchor, runs[i : i + n], out=anchor)
        row = self.row_of_word
        place = np.flatnonzero((row[:n] == row[PHRASE - 1 :]) & self.has_id[row[:n]])
        return place, anchor[place], _rolling(hashes, PHRASE)[place]


def _rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes."""
    n = hashes.size - width + 1
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = out * _MULTIPLIER + hashes[i : i + n]
    return out


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MULTIPLIER
    return values ^ values >> np.uint64(29)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order that brings equal keys together, and where each key begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: keys.size])


def _by_bucket(buckets: np.ndarray, shard: int, **columns: np.ndarray) -> pa.Table:
    """One row for each bucket, with its part of every column as bytes."""
    order, begins = _groups(buckets)
    cuts = [*begins.tolist(), buckets.size]
    packed = {name: column[order] for name, column in columns.items()}
    return pa.table({
        "bucket": pa.array(buckets[order[begins]], pa.int32()),
        "shard": pa.array([shard] * begins.size, pa.int32()),
        **{name: pa.array([c[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for name, c in packed.items()},
    })


def _unpacked(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _replies(messages: pa.Table, widths: np.ndarray, kept: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """For the shard of each message, its part of the ``kept`` rows of every column."""
    cuts = [0, *np.cumsum(widths).tolist()]
    packed = {name: [c[a:b][kept[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])] for name, c in columns.items()}
    return pa.table({"shard": messages["shard"], **{name: pa.array(c, pa.binary()) for name, c in packed.items()}})


def _anchors_of(buckets: int):
    def send(docs: pa.Table) -> pa.Table:
        texts = ShardTexts(docs)
        place, anchor, _ = texts.phrases()
        order, begins = _groups(anchor)
        holder = texts.ids[texts.row_of_word[place[order]]]
        ends = np.append(begins[1:], anchor.size) - 1
        keys = anchor[order[begins]]
        return _by_bucket(
            (keys % np.uint64(buckets)).astype(np.int32), docs["shard"][0].as_py() if docs.num_rows else 0,
            keys=keys, shared=(holder[begins] < holder[ends[: begins.size]]).astype(np.uint8),
        )

    return send


def _recurring_anchors(messages: pa.Table) -> pa.Table:
    """Tells every shard which of its anchors occur in two or more documents."""
    keys, shared = _unpacked(messages["keys"], np.uint64), _unpacked(messages["shared"], np.uint8)
    order, begins = _groups(keys)
    widths = np.diff(np.append(begins, keys.size))
    holders = np.add.reduceat(shared[order].astype(np.int64), begins) + widths
    kept = np.empty(keys.size, dtype=bool)
    kept[order] = np.repeat(holders > 1, widths)
    return _replies(messages, np.array([len(k) // 8 for k in messages["keys"].to_pylist()]), kept, keys=keys)


def _suspects_of(buckets: int):
    def send(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        if not docs.num_rows or not anchors.num_rows:
            return _by_bucket(
                np.zeros(0, np.int32), 0, keys=np.zeros(0), holders=np.zeros(0), places=np.zeros(0), shared=np.zeros(0)
            )
        texts = ShardTexts(docs)
        place, anchor, phrase = texts.phrases()
        recurring = np.isin(anchor, _unpacked(anchors["keys"], np.uint64))
        place, anchor, phrase = place[recurring], anchor[recurring], phrase[recurring]
        order, begins = _groups(phrase)
        holder = texts.ids[texts.row_of_word[place[order]]]
        ends = np.append(begins[1:], phrase.size) - 1
        first = order[begins]
        return _by_bucket(
            (anchor[first] % np.uint64(buckets)).astype(np.int32), docs["shard"][0].as_py(),
            keys=phrase[first], holders=holder[begins], places=place[first].astype(np.uint32),
            shared=(holder[begins] < holder[ends[: begins.size]]).astype(np.uint8),
        )

    return send


def _recurring_phrases(messages: pa.Table) -> pa.Table:
    """Tells every shard where to read its recurring phrases, and the first document that holds each."""
    keys, holders = _unpacked(messages["keys"], np.uint64), _unpacked(messages["holders"], np.int64)
    places, shared = _unpacked(messages["places"], np.uint32), _unpacked(messages["shared"], np.uint8)
    order, begins = _groups(keys)
    firsts = np.empty_like(holders)
    firsts[order] = np.repeat(np.minimum.reduceat(holders[order], begins), np.diff(np.append(begins, keys.size)))
    kept = (firsts < holders) | (shared > 0)
    return _replies(
        messages, np.array([len(k) // 8 for k in messages["keys"].to_pylist()]), kept, places=places, firsts=firsts
    )


def _spelled(codes: np.ndarray, base: int) -> str:
    """``DIGITS`` characters for each code, from a range of their own for each digit.

    A node of the automaton looks through its branches one by one; so it has
    at most ``base`` of them.
    """
    digits = codes[:, None] // base ** np.arange(DIGITS) % base
    return (1 + digits + base * np.arange(DIGITS)).astype("<u4").tobytes().decode("utf-32-le")


def covered_words(texts: ShardTexts, places: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which words lie in a phrase that a document with a smaller id holds.

    ``places`` names the first word of one occurrence of each phrase.
    """
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts.words)), dtype=np.int64, count=texts.begins[-1])
    marks = np.zeros(words.size + 1, dtype=np.int64)
    for i in range(0, places.size, AUTOMATON_PHRASES):
        phrases = words[places[i : i + AUTOMATON_PHRASES, None].astype(np.int64) + np.arange(PHRASE)]
        known, codes = np.unique(phrases, return_inverse=True)
        base = int(known.size ** (1 / DIGITS)) + 2
        patterns, length = _spelled(codes.ravel() + 1, base), PHRASE * DIGITS
        code_of = np.zeros(len(numbers), dtype=np.int64)  # words of no phrase share code 0
        code_of[known] = np.arange(known.size) + 1
        stream = _spelled(code_of[words], base)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for j, first in enumerate(firsts[i : i + AUTOMATON_PHRASES].tolist()):
            automaton.add_word(patterns[j * length : (j + 1) * length], first)
        automaton.make_automaton()
        for row in np.flatnonzero(texts.has_id & (np.diff(texts.begins) >= PHRASE)).tolist():
            begin, end, own = int(texts.begins[row]), int(texts.begins[row + 1]), int(texts.ids[row])
            # The automaton copies the whole text it is given, so it gets no more than the document.
            found = [at for at, first in automaton.iter(stream[begin * DIGITS : end * DIGITS]) if first < own]
            if found:
                last = begin + np.array(found) // DIGITS
                marks[last - PHRASE + 1] += 1
                marks[last + 1] -= 1
    return np.cumsum(marks)[:-1] > 0


def _drop(docs: pa.Table, phrases: pa.Table) -> pa.Table:
    texts = ShardTexts(docs)
    covered = covered_words(texts, _unpacked(phrases["places"], np.uint32), _unpacked(phrases["firsts"], np.int64))
    kept, removed = [], []
    for row, words in enumerate(texts.words):
        gone = covered[texts.begins[row] : texts.begins[row + 1]]
        removed.append(int(gone.sum()))
        kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words).decode())
    was = texts.rows.field("text")
    text = pa.array(kept, was.type, mask=was.is_null().to_numpy(zero_copy_only=False))
    fields = [text if f.name == "text" else texts.rows.field(f.name) for f in texts.rows.type]
    return pa.table({
        "doc": pa.StructArray.from_arrays(fields, fields=list(texts.rows.type)),
        "n_words": pa.array([len(w) for w in texts.words], pa.int64()), "n_removed": pa.array(removed, pa.int64()),
    })


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc``, ``n_words`` and ``n_removed`` of every row of ``docs``.

    ``doc`` is the row with the words it keeps, joined by one space, as ``text``.
    """
    chars = docs.agg(F.sum(F.length("text")).alias("n")).first().n or 0
    shards = chars // SHARD_CHARS + 1
    buckets = shards // SHARDS_PER_BUCKET + 1
    rows = docs.select(F.struct("*").alias("doc"))
    dealt = rows.select(F.pmod(F.xxhash64("doc.doc_id", "doc.text"), F.lit(shards)).cast("int").alias("shard"), "doc")
    by_shard = dealt.groupBy("shard")
    anchors = (
        by_shard.applyInArrow(_anchors_of(buckets), "bucket int, shard int, keys binary, shared binary")
        .groupBy("bucket").applyInArrow(_recurring_anchors, "shard int, keys binary")
    )
    phrases = (
        by_shard.cogroup(anchors.groupBy("shard"))
        .applyInArrow(_suspects_of(buckets), "bucket int, shard int, keys binary, holders binary, places binary, shared binary")
        .groupBy("bucket").applyInArrow(_recurring_phrases, "shard int, places binary, firsts binary")
    )
    result = T.StructType([
        T.StructField("doc", rows.schema["doc"].dataType), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
    ])
    return by_shard.cogroup(phrases.groupBy("shard")).applyInArrow(_drop, result)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many it loses, and a digest of what stays."""
    cleaned = drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(F.coalesce("doc.text", F.lit("")), 256).alias("kept_sha256")
    )
