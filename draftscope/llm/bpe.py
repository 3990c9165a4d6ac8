"""Byte-pair encoding and decoding of whole texts over a trie of their words.

The distinct words of a stretch of texts form a trie.  Its nodes carry one
number each: the last token of the prefix's encoding.  That is enough, since
an encoding is valid exactly if every two neighbouring tokens are: the last
token of a longer prefix is the one token ending there that may follow the
last token of what stands before it.  The trie is walked depth first (the
sorted words are that walk), so a prefix that many words share is encoded
once.  Words met before come from a cache of bounded size.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with word ends:
NFC, lower-casing, white space dropped, words split into runs of letters,
single digits and runs of other characters.  Special tokens written in a text
keep their ids.

Defined results: a null or empty text has no tokens and decodes to an empty
text; a repeated row is encoded like the first.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.llm import hashed_words
from draftscope.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END = "</w>"
MAX_CACHED = 300_000
# Pairs of neighbouring tokens whose verdict is remembered.
MAX_PAIRS = 2_000_000
NEVER = 1 << 60
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
# str.split() also splits at these four control characters, which are not white space in Unicode.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    return [hidden.get(b, chr(b)) for b in range(256)]


class WordEncoder:
    """A vocabulary with its merges, able to encode a set of words at once."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            data = json.load(file)
        self.ids: dict[str, int] = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in (*self.ids.items(), *self.special.items())}
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            left, right = self.ids[a], self.ids[b]
            self.rank[left, right] = rank
            self.parts[self.ids[a + b]] = left, right, rank
        # Tokens that are the encoding of their own text; others never occur.
        reachable: set[int] = set(self.tokens) - set(self.parts)
        for token, (left, right, _) in self.parts.items():
            if left in reachable and right in reachable and self._first_merge(left, right) == (left, right):
                reachable.add(token)
        self.usable = {text: i for text, i in self.ids.items() if i in reachable}
        self.follows: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that held one edge of a token while it was merged, with the rank of the merge that ended each."""
        pieces, ended = [(token, NEVER)], NEVER
        while token in self.parts:
            ended = self.parts[token][2]
            token = self.parts[token][side]
            pieces.append((token, ended))
        return pieces[::-1]

    def _first_merge(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge that would join two neighbouring tokens, if any does."""
        before, after = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            rank = self.rank.get((a, b), NEVER)
            # Of equal merges the leftmost comes first.
            if rank < a_ends and rank <= b_ends and rank < NEVER:
                return a, b
            if a_ends == b_ends == NEVER:
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of every word, given in byte characters."""
        if len(self.follows) > MAX_PAIRS:
            self.follows.clear()
        follows, find, known = self.follows, self.usable.get, self.follows.get
        encoded: dict[str, list[int]] = {}
        # The trie path to the last word: the last token of each prefix, and where that token begins.
        last, begin = [-1], [0]
        before = ""

        def ending(text: str, end: int, stop: int) -> tuple[int, int]:
            """The last token of ``text[:stop]``, which begins before ``end``, and where it begins."""
            start = end
            while start:
                start -= 1
                token = find(text[start:stop])
                if token is not None:
                    if not start:
                        return token, 0
                    pair = last[start] << 32 | token
                    fits = known(pair)
                    if fits is None:
                        fits = follows[pair] = self._first_merge(last[start], token) is None
                    if fits:
                        return token, start
            raise ValueError(f"no encoding of {text[:stop]!r}")

        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(size, len(before)) - 1
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], begin[shared + 1 :]
            for end in range(shared + 1, size):
                token, start = ending(word, end, end)
                last.append(token)
                begin.append(start)
            token, start = ending(word + END, size, size + len(END))
            ids = [token]
            while start:
                ids.append(last[start])
                start = begin[start]
            ids.reverse()
            encoded[word] = ids
            before = word
        return encoded

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids: their tokens, word ends included, with spaces between."""
        return " ".join([self.tokens[i] for i in ids])


class TextEncoder:
    """Encodes texts with a cache of the words already met."""

    def __init__(self, words: WordEncoder):
        self.words = words
        self.split = regex.compile(WORD)
        self.special = regex.compile("(" + "|".join(map(regex.escape, words.special)) + ")") if words.special else None
        self.characters = _byte_characters()
        self.packed = {i: i.to_bytes(4, "little") for i in words.tokens}.__getitem__
        self.known: dict[str, tuple[bytes, str]] = {}

    def chunks(self, text: str) -> list[str]:
        """The stretches between white space of a text, in their normal form."""
        if self.special and "<|" in text and len(parts := self.special.split(text)) > 1:
            # A special token is the only chunk with an upper-case mark before it.
            return [c for i, p in enumerate(parts) for c in (["S" + p] if i % 2 else self.chunks(p))]
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        if "Σ" in text:
            text = text.replace("Σ", "σ")  # lower() would look at the place in the word
        text = text.lower()
        if any(mark in text for mark in SEPARATORS):
            return [c for c in regex.split(r"\p{White_Space}+", text) if c]
        return text.split()

    def learn(self, chunks: set[str]) -> None:
        """Adds the encodings of new chunks to the cache."""
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        shown, packed, tokens = self.characters, self.packed, self.words.tokens
        split, own = {}, set()
        for chunk in chunks:
            if chunk in self.known:
                continue
            if chunk[0] == "S":
                token = self.words.special[chunk[1:]]
                self.known[chunk] = packed(token), tokens[token]
            elif chunk.isascii() and chunk.isalpha():
                split[chunk] = (chunk,)
                own.add(chunk)
            else:
                words = self.split.findall(chunk)
                if not chunk.isascii() or not chunk.isprintable():
                    words = ["".join([shown[b] for b in word.encode()]) for word in words]
                split[chunk] = words
                own.update(words)
        encoded = {
            word: (b"".join([packed(i) for i in ids]), " ".join([tokens[i] for i in ids]))
            for word, ids in self.words.encode_words(own).items()
        }
        for chunk, words in split.items():
            if len(words) == 1:
                self.known[chunk] = encoded[words[0]]
            else:
                found = [encoded[word] for word in words]
                self.known[chunk] = b"".join([ids for ids, _ in found]), " ".join([text for _, text in found])

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Token ids (little-endian, four bytes each) and decoded text of every text."""
        chunked = [self.chunks(text) for text in texts]
        self.learn(set().union(*chunked))
        known = self.known
        for chunks in chunked:
            found = [known[chunk] for chunk in chunks]
            yield b"".join([ids for ids, _ in found]), " ".join([text for _, text in found])


def _encoder(spark: SparkSession, vocabulary: str | None):
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return spark.sparkContext.broadcast(WordEncoder(path))


def _encoded(docs: DataFrame, vocabulary: str | None, schema: str, columns) -> DataFrame:
    """``doc_id`` and what ``columns`` makes of the ids and the decoded text of each text."""
    shared = _encoder(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        gc.disable()  # the cache holds millions of objects and no cycles; scanning it takes longer than filling it
        try:
            for batch in batches:
                yield from encode_batch(encoder, batch)
        finally:
            gc.enable()

    def encode_batch(encoder: TextEncoder, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch.column(1)
        sizes = batch.column(2).to_pylist()
        first = size = 0
        for i in range(len(sizes) + 1):
            if i == len(sizes) or size and size + sizes[i] > 4 * hashed_words.SLICE_BYTES:
                if i > first:
                    rows = [columns(*row) for row in encoder.encode(texts[first:i].to_pylist())]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:i], *(pa.array(c) for c in zip(*rows))], names=names
                    )
                first, size = i, 0
            if i < len(sizes):
                size += sizes[i]

    names = [part.split()[0] for part in schema.split(", ")]
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.length(text).alias("size")).mapInArrow(encode, schema)


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``tokens``, the token ids of every text.

    ``vocabulary`` is the path of the JSON file; without one it is looked for
    in the folder that ``TOKENIZER_DIR`` names.
    """
    return _encoded(docs, vocabulary, "doc_id long, tokens array<int>", lambda ids, text: (np.frombuffer(ids, dtype="<i4"),))


def round_trips(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the text they decode to."""
    return _encoded(
        docs, vocabulary, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return round_trips(read_table(spark, tables_dir, "documents"))
