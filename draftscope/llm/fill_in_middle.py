"""Rearranges texts so that a model learns to fill in a missing middle part.

A text is cut at two token boundaries into prefix, middle and suffix, which are
written behind marks, the middle last: prefix first (``psm``) or suffix first
(``spm``).  A token is a run of ASCII letters or any other single character.

The boundaries of a text form a :class:`BoundarySet`: for every 65,536
characters one container, stored as a list, a bitmap or runs, whichever is
smallest, with running totals over all containers.  The offset behind any
number of tokens is found by a search among the totals and one container.

Defined results: null and empty texts, texts that contain a mark and a chosen
share of the others stay as they are (``plain``).  What happens to a document
follows from its id and ``seed`` alone, so repeated rows are cut alike; rows
with a null id count as having an empty one.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

CONTAINER = 1 << 16
RESULT = "text string, form string, n_tokens long, prefix_chars long, middle_chars long"


@dataclass
class ListContainer:
    """Sorted positions, two bytes each."""

    positions: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.positions[rank])


@dataclass
class BitmapContainer:
    """One bit per position, and how many are set before each word of 64."""

    words: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.before, rank, side="right")) - 1
        word = int(self.words[at])
        for _ in range(rank - int(self.before[at])):
            word &= word - 1
        return at * 64 + (word & -word).bit_length() - 1


@dataclass
class RunContainer:
    """Runs of consecutive positions: where each starts, and how many positions lie before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.starts[at]) + rank - int(self.before[at])


def container(positions: np.ndarray) -> ListContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted positions below ``CONTAINER``."""
    starts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    if 4 * starts.size < min(2 * positions.size, CONTAINER // 8):
        return RunContainer(positions[starts].astype(np.uint16), starts.astype(np.uint16))
    if positions.size <= CONTAINER // 16:
        return ListContainer(positions.astype(np.uint16))
    bits = np.zeros(CONTAINER, dtype=bool)
    bits[positions] = True
    words = np.packbits(bits, bitorder="little").view("<u8")
    counts = np.bitwise_count(words).astype(np.int64)
    return BitmapContainer(words, np.cumsum(counts) - counts)


class BoundarySet:
    """The last character of every token of a text, for finding the offset behind any number of tokens."""

    def __init__(self, text: str):
        self.containers, sizes = [], []
        for i in range(0, len(text), CONTAINER):
            # One character more tells whether a word goes on in the next container.
            points = np.frombuffer(text[i : i + CONTAINER + 1].encode("utf-32-le"), dtype="<u4")
            letter = ((points | 32) - 97 < 26) & (points < 128)
            last = np.ones(min(points.size, CONTAINER), dtype=bool)
            last[: points.size - 1] = ~(letter[:-1] & letter[1:])
            positions = np.flatnonzero(last)
            if positions.size:
                self.containers.append((i, container(positions)))
                sizes.append(positions.size)
        self.totals = np.cumsum([0, *sizes])

    def __len__(self) -> int:
        return int(self.totals[-1])

    def offset(self, tokens: int) -> int:
        """The number of characters in the first ``tokens`` tokens."""
        if not tokens:
            return 0
        at = int(np.searchsorted(self.totals, tokens - 1, side="right")) - 1
        begin, held = self.containers[at]
        return begin + held.select(tokens - 1 - int(self.totals[at])) + 1


def _numbers(doc_id: int | None, seed: str) -> list[int]:
    """Four numbers of 32 bits drawn for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else int(doc_id)}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str | None, doc_id: int | None, seed: str = "1") -> tuple:
    """The new text, its form, the number of tokens, and the characters of prefix and middle."""
    boundaries = BoundarySet(text or "")
    n = len(boundaries)
    first, second, plain, order = _numbers(doc_id, seed)
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in MARKS):
        return text, "plain", n, None, None
    begin, end = (boundaries.offset(k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        form, out = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, out = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return out, form, n, len(prefix), len(middle)


def fill_in_middle(docs: DataFrame, seed: str = "1") -> DataFrame:
    """``doc`` (the row as it was) and ``result``: ``text``, ``form``, ``n_tokens``, ``prefix_chars``, ``middle_chars``."""
    def rearrange(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        # As strings, ids with nulls among them stay whole numbers.
        rows = [rearranged(text, None if pd.isna(i) else int(i), seed) for i, text in zip(ids, texts)]
        out = pd.DataFrame(rows, columns=["text", "form", "n_tokens", "prefix_chars", "middle_chars"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.select(F.struct("*").alias("doc")).select(
        "doc", F.pandas_udf(rearrange, RESULT)(F.col("doc.doc_id").cast("string"), "doc.text").alias("result")
    )


def restored(text: Column, form: Column) -> Column:
    """The original of a rearranged text."""
    parts = F.split(text, "|".join(MARKS))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document was cut, with digests of the new text and of the original rebuilt from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text, form = F.coalesce("result.text", F.lit("")), F.col("result.form")
    return fill_in_middle(docs).select(
        "doc.doc_id", F.col("result.n_tokens").alias("n"), "result.form", "result.prefix_chars", "result.middle_chars",
        F.sha2(text, 256).alias("output_sha256"), F.sha2(restored(text, form), 256).alias("restored_sha256"),
    )
