"""Encoding and decoding against the tokenizer library."""

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from draftscope.llm import bpe
from tests.llm.tables import documents

ODD = [
    "Hello, it's <|endoftext|> World 123", "", "a  b</w> c", "日本語 🙂🙂", "x\x1cq\x1d 'S ΟΔΟΣ Σ İ", "aaaaaaaaa banana !!!!!!!!", "S <|startoftext|><|endoftext|>é́é",
    "<|foo|> ½ ² ٣ a　b", "long" * 20_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_texts_encode_and_decode_like_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aeinrstholdw'. 1éß\n") for _ in range(2_000)) for _ in range(60)]
    encoder = bpe.TextEncoder(bpe.WordEncoder(vocabulary))
    for text, (ids, decoded) in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids == b"".join(i.to_bytes(4, "little") for i in want)
        assert decoded == library.decode(want, skip_special_tokens=False)


def test_a_word_of_millions_of_letters_takes_seconds(vocabulary):
    encoder = bpe.TextEncoder(bpe.WordEncoder(vocabulary))
    started = time.monotonic()
    ((ids, decoded),) = encoder.encode(["long" * 1_000_000])
    assert time.monotonic() - started < 60 and decoded.replace(" ", "") == "long" * 1_000_000 + bpe.END


def test_forgotten_pairs_change_nothing(vocabulary, monkeypatch):
    texts = ["some words here", "other words there"]
    want = [list(bpe.TextEncoder(bpe.WordEncoder(vocabulary)).encode([t])) for t in texts]
    monkeypatch.setattr(bpe, "MAX_PAIRS", 0)
    encoder = bpe.TextEncoder(bpe.WordEncoder(vocabulary))
    assert [list(encoder.encode([t])) for t in texts] == want


def test_tables(spark, vocabulary):
    docs = documents(spark, ["two words", None, "", "two words"])
    rows = {r.doc_id: r.tokens for r in bpe.encode_texts(docs, vocabulary).collect()}
    assert rows[1] == rows[4] and len(rows[1]) == 2 and rows[2] == rows[3] == []
    assert {r.doc_id: r.n_tokens for r in bpe.round_trips(docs, vocabulary).collect()} == {1: 2, 2: 0, 3: 0, 4: 2}
    assert bpe.encode_texts(docs.limit(0), vocabulary).collect() == []
