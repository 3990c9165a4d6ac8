"""Words of whole texts as hashed features, computed on byte arrays.

A word is a run of ASCII letters and of other characters that are neither
punctuation nor white space; its features are its first four bytes, its first
five bytes and the word itself (up to sixteen bytes), each hashed to ``BITS``
bits.  The short prefixes let a model recognise inflected and misspelt forms.

Many scripts put no spaces between words.  So every character of three or
more bytes, and every non-ASCII one of a run over sixteen bytes, also counts
as a word of its own, whose features are the two, three and four characters
from there on.  Texts are handled in slices of
about ``SLICE_BYTES`` so that temporary arrays stay small whatever the
batch; a longer text forms a slice of its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BITS = 18
N_FEATURES = 3
SLICE_BYTES = 1 << 20

_byte = np.arange(256)
_LETTER = ((_byte | 32) >= 97) & ((_byte | 32) <= 122) & (_byte < 128) | (_byte >= 128)
_SENTENCE_END = np.isin(_byte, list(b".!?\n"))
# Punctuation and white space of two and three bytes from the Arabic block on, and which of it ends a sentence.
_BREAK = np.array([c >= 0x600 and unicodedata.category(chr(c))[0] in "PZ" for c in range(1 << 16)])
_STOPS = np.array([ord(c) for c in "。．！？｡︒؟۔।॥።፧။។‼⁇⁈⁉\u2028\u2029"])
_WIDTH = np.select([_byte >= 0xF0, _byte >= 0xE0, _byte >= 0xC0], [4, 3, 2], 1)
_LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
# Odd 64-bit multipliers, one per feature and one for a word's second half.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


@dataclass
class Words:
    """The words of some texts, in order.

    ``text``: index of each word's text; ``sentence``: index of its sentence,
    counted over all texts and only for sentences with words; ``start`` and
    ``end``: byte offsets in ``data``; ``features``: one row per word.
    """

    text: np.ndarray
    sentence: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``SLICE_BYTES`` together."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented Latin-1 capitals lower-cased."""
    out = _LOWER[data]
    if data.size > 1:
        second = data[1:]
        capital = (data[:-1] == 0xC3) & (second >= 0x80) & (second <= 0x9E) & (second != 0x97)
        out[1:][capital] += 0x20
    return out


def _breaks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and code points of the non-ASCII punctuation and white space."""
    at = np.flatnonzero((data >= 0xD8) & (data < 0xF0))
    a, b, c = (data[at + i].astype(np.int32) & 0x3F for i in range(3))
    point = np.where(data[at] < 0xE0, (a & 0x1F) << 6 | b, (a & 0x0F) << 12 | b << 6 | c)
    found = _BREAK[point]
    return at[found], point[found]


def _grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end of the run and features of the character sequences inside runs."""
    at = np.flatnonzero(data >= 0xC0)
    run = np.searchsorted(start, at, side="right") - 1
    inside = (run >= 0) & (at < end[run]) if start.size else np.zeros(at.size, dtype=bool)
    at, run = at[inside], run[inside]
    chosen = (data[at] >= 0xE0) | (end[run] - start[run] > 16)
    at, stop = at[chosen], end[run[chosen]]
    features = np.empty((at.size, N_FEATURES), dtype=np.int32)
    to = np.minimum(at + _WIDTH[data[at]], stop)
    for i in range(N_FEATURES):
        to = np.minimum(to + _WIDTH[data[to]], stop)
        low, high = _packed(data, at, to)
        features[:, i] = ((low ^ (high * _MIX[3])) * _MIX[i]) >> np.uint64(64 - BITS)
    return at, stop, features


def _packed(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first sixteen bytes of each range as two numbers."""
    packed = np.lib.stride_tricks.sliding_window_view(data, 16)[start]
    packed[np.arange(16) >= (end - start)[:, None]] = 0
    halves = packed.view("<u8").reshape(-1, 2)
    return halves[:, 0], halves[:, 1]


def words(texts: list[bytes]) -> Words:
    """All words of ``texts`` with their hashed features."""
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    offsets = np.concatenate([[1], 1 + np.cumsum(lengths)])
    data = lowered(np.frombuffer(b"\n" + b"\n".join(texts) + b"\n" + bytes(16), dtype=np.uint8))
    letter, stop = _LETTER[data], _SENTENCE_END[data]
    at, point = _breaks(data)
    for i in range(3):
        letter[at[point >= (0, 0, 0x800)[i]] + i] = False
    stop[at[np.isin(point, _STOPS)]] = True
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    low, high = _packed(data, start, end)
    keys = np.stack([
        (low & np.uint64(0xFFFFFFFF)) * _MIX[0],
        (low & np.uint64(0xFFFFFFFFFF)) * _MIX[1],
        (low ^ (high * _MIX[3])) * _MIX[2],
    ], axis=1)
    features = (keys >> np.uint64(64 - BITS)).astype(np.int32)
    inner, inner_end, grams = _grams(data, start, end)
    if inner.size:
        order = np.argsort(np.concatenate([start, inner]), kind="stable")
        start, end = np.concatenate([start, inner])[order], np.concatenate([end, inner_end])[order]
        features = np.concatenate([features, grams])[order]
    sentence = np.cumsum(stop, dtype=np.int32)[start]
    if start.size:
        sentence = np.concatenate([[0], np.cumsum(sentence[1:] != sentence[:-1])])
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(text, sentence, start, end, features, data, offsets)
