"""Passage deduplication, periodic runs and fill-in-the-middle against direct computations."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from draftscope.llm import fill_in_middle, passage_dedup, periodic_runs
from tests.llm.tables import documents, without_id


# ---------------------------------------------------------------------------
# Passages


def without_repeated_phrases(texts, width=passage_dedup.PHRASE):
    """The words each text keeps; ids are positions."""
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, own in enumerate(words):
        for j in range(len(own) - width + 1):
            first.setdefault(tuple(own[j : j + width]), i)
    kept = []
    for i, own in enumerate(words):
        gone = set()
        for j in range(len(own) - width + 1):
            if first[tuple(own[j : j + width])] < i:
                gone |= set(range(j, j + width))
        kept.append(" ".join(w.decode() for j, w in enumerate(own) if j not in gone))
    return kept


def made_up_texts():
    """Texts of few words that share passages of many lengths, whole copies among them."""
    rng = random.Random(5)
    passages = [[rng.choice("ab cd ef gh é 中 x1".split()) for _ in range(rng.randint(10, 40))] for _ in range(12)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(passages)
            words += passage[rng.randint(0, 5) :] + [f"w{rng.randint(0, 10**6)}" for _ in range(rng.randint(0, 4))]
        texts.append(rng.choice([" ", "\n", "\t \x0b"]).join(words))
    return texts + [texts[3], texts[3], None, "", " \n ", " ".join(["same"] * 30), " ".join(["same"] * 14), " ".join(texts[:20])]


@pytest.mark.parametrize("shard_chars, phrases", [(4_000_000, 1 << 16), (900, 7)])
def test_passages_match_a_direct_computation(spark, monkeypatch, shard_chars, phrases):
    monkeypatch.setattr(passage_dedup, "SHARD_CHARS", shard_chars)
    monkeypatch.setattr(passage_dedup, "SHARDS_PER_BUCKET", 3)
    texts = made_up_texts()
    docs = documents(spark, texts)
    want = without_repeated_phrases(texts)
    rows = passage_dedup.drop_repeated_passages(docs).collect()
    assert rows[0].doc.asDict().keys() == set(docs.columns)
    assert {r.doc.doc_id: r.doc.text or "" for r in rows} == {i: t for i, t in enumerate(want, start=1)}
    for r in rows:
        n = len((texts[r.doc.doc_id - 1] or "").encode().split())
        assert (r.n_words, r.n_removed) == (n, n - len(want[r.doc.doc_id - 1].split()))
        assert (r.doc.text is None) == (texts[r.doc.doc_id - 1] is None)


def test_an_automaton_reads_one_place_and_finds_the_others(monkeypatch):
    monkeypatch.setattr(passage_dedup, "AUTOMATON_PHRASES", 2)
    import pyarrow as pa

    words = [f"w{i}" for i in range(15)]
    rows = [{"doc_id": 4, "text": " ".join(words)}, {"doc_id": 9, "text": "x " + " ".join(words) + " y"}]
    texts = passage_dedup.ShardTexts(pa.table({"doc": pa.array(rows), "shard": [0, 0]}))
    covered = passage_dedup.covered_words(texts, np.array([0, 1, 2], np.uint32), np.array([4, 4, 4]))
    assert covered.tolist() == [False] * 15 + [False] + [True] * 15 + [False]


def test_passages_of_rows_without_id_of_repeated_rows_and_of_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = documents(spark, [text, text + " more"])
    rows = passage_dedup.drop_repeated_passages(docs.union(docs).union(without_id(spark, text))).collect()
    assert sorted((r.doc.doc_id or 0, r.doc.text, r.n_removed) for r in rows) == (
        [(0, text, 0)] + [(1, text, 0)] * 2 + [(2, "more", 20)] * 2
    )
    assert passage_dedup.drop_repeated_passages(docs.limit(0)).collect() == []


# ---------------------------------------------------------------------------
# Periodic runs


def direct_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return [(start, length, period) for (start, length), period in sorted(found.items())]


@pytest.mark.parametrize("first_scale", [2, 8, 16])
def test_runs_match_a_direct_search(monkeypatch, first_scale):
    monkeypatch.setattr(periodic_runs, "FIRST_SCALE", first_scale)
    rng = random.Random(first_scale)
    for _ in range(60):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = []
            for _ in range(rng.randint(0, 5)):
                unit = [b"%d" % rng.randint(1, rng.choice([1, 2, 60])) for _ in range(rng.randint(1, rng.choice([3, 20, 60])))]
                words += (unit * rng.randint(1, 9))[: rng.randint(0, 500)]
            texts.append(words)
        assert periodic_runs.find_runs(texts) == [direct_runs(words) for words in texts]


def test_transforms_are_exact_at_every_place():
    rng = np.random.default_rng(2)
    for scale in (2, 16, 64):
        words = rng.integers(0, 3, 9 * scale)
        words[5 * scale :][: 2 * scale] = words[3 * scale + 1 :][: 2 * scale]
        starts, distances = periodic_runs.repeated_blocks(words, 7, scale)
        want = [
            (at, d) for at in range(0, 7 * scale, scale) for d in range(scale, 2 * scale)
            if (words[at : at + scale] == words[at + d : at + d + scale]).all()
        ]
        assert sorted(zip(starts.tolist(), distances.tolist())) == want


def test_runs_are_collapsed_to_their_first_period(spark):
    long = " ".join(f"w{i % 1_000}" for i in range(60_000))
    texts = ["go " * 8 + "on", "a b a b a b a b a", "a b c a b c a b c", None, "", long]
    rows = {r.doc.doc_id: r.result for r in periodic_runs.collapse_runs(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(1, 7)] == [
        "go on", "a b", "a b c a b c a b c", None, "", " ".join(f"w{i}" for i in range(1_000)),
    ]
    assert [[tuple(run) for run in rows[i].runs] for i in range(1, 7)] == [[(0, 8, 1)], [(0, 9, 2)], [], [], [], [(0, 60_000, 1_000)]]


def test_the_report_names_the_longest_run(spark):
    docs = documents(spark, ["a a a a a a b c b c b c b c x y x y x y x y", "nothing here", None])
    rows = {r.doc_id: tuple(r)[1:6] for r in periodic_runs.run_report(docs.union(without_id(spark, "z"))).collect()}
    assert rows == {1: (3, 6, 8, 2, 4000), 2: (0, None, None, None, None), 3: (0, None, None, None, None), None: (0, None, None, None, None)}
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


# ---------------------------------------------------------------------------
# Fill in the middle


TEXTS = [
    "Hello, wide world", "", "a", "é中 ab\n\n12", "ab" * 40_000 + " end", "x " * 90_000, "." * 200_000 + "ab" * 50_000,
    "".join(random.Random(3).choice("ab .1") for _ in range(150_000)), "𝔘𝔫 ab" * 30_000,
]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_boundaries_match_the_tokens(text):
    ends = np.cumsum([0] + [len(t) for t in re.findall(r"[A-Za-z]+|[^A-Za-z]", text)])
    boundaries = fill_in_middle.BoundarySet(text)
    assert len(boundaries) == ends.size - 1
    for k in {0, ends.size - 1, *random.Random(1).choices(range(ends.size), k=300)}:
        assert boundaries.offset(k) == ends[k]


def test_every_container_finds_its_positions():
    kinds = set()
    for positions in (np.array([0, 5, 65_535]), np.arange(3, 60_000), np.flatnonzero(np.arange(65_536) % 3)):
        held = fill_in_middle.container(positions)
        kinds.add(type(held))
        assert all(held.select(k) == positions[k] for k in range(0, positions.size, 97)) and held.select(positions.size - 1) == positions[-1]
    assert len(kinds) == 3


def test_rearranged_texts_can_be_restored(spark):
    texts = TEXTS[:4] + [None, "has <S> in it"] + [f"text number {i}, with some words" for i in range(200)]
    docs = documents(spark, texts).union(without_id(spark, "no id"))
    rows = fill_in_middle.fill_in_middle(docs).select(
        "doc.*", "result.form", "result.prefix_chars", "result.middle_chars", "result.text",
        fill_in_middle.restored(fill_in_middle.F.col("result.text"), fill_in_middle.F.col("result.form")).alias("original"),
    ).collect()
    forms = {r.form for r in rows}
    assert forms == {"plain", "psm", "spm"}
    for doc_id, text, form, prefix, middle, new, original in ((r[0], r[1], *r[7:]) for r in rows):
        assert original == text
        if form == "plain":
            assert new == text and prefix is None and middle is None
        else:
            assert new.endswith("<M>" + text[prefix : prefix + middle]) and new.startswith("<P>" if form == "psm" else "<S>")
    assert {r.form for r in rows if r[0] in (2, 5, 6)} == {"plain"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []
