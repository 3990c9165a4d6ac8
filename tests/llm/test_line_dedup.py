"""Line deduplication against a direct computation."""

from draftscope.llm import line_dedup
from tests.llm.tables import documents, without_id


def expected(texts):
    """What each text keeps; ids are positions from 1."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    return [
        "\n".join(
            line for line in (text or "").split("\n")
            if len(key(line)) < 10 or len(holders[key(line)]) == 1 or min(holders[key(line)]) == i
        )
        for i, text in enumerate(texts)
    ]


TEXTS = [
    "a common line here\nonly in one\nshort\na common line here",
    " A Common LINE here \t\nsomething else entirely\nshort",
    "", None, "\n\n", "äöüäöüäöü\näöüäöüäöüä", "äöüäöüäöüä\nÄöüäöüäöüä\näöüäöüäöü",
    "word " * 30_000 + "\na common line here",
    "only twice in this one\nonly twice in this one",
]


def test_lines_match_a_direct_computation(spark):
    result = line_dedup.drop_repeated_lines(documents(spark, TEXTS)).select("doc.doc_id", "result.*").collect()
    want = expected(TEXTS)
    for row in result:
        assert (row.text or "") == want[row.doc_id - 1]
        lines = (TEXTS[row.doc_id - 1] or "").split("\n")
        assert (row.n_lines, row.n_dropped) == (len(lines), len(lines) - len(want[row.doc_id - 1].split("\n")))


def test_rows_without_id_keep_their_lines_and_repeated_rows_lose_the_same(spark):
    docs = documents(spark, TEXTS[:2])
    rows = line_dedup.with_unique_lines(docs.union(docs).union(without_id(spark, TEXTS[0])))
    assert rows.columns == docs.columns
    kept = sorted((r.doc_id or 0, r.text) for r in rows.collect())
    assert kept == [(0, TEXTS[0]), (1, TEXTS[0]), (1, TEXTS[0])] + [(2, "something else entirely\nshort")] * 2


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BITS_PER_LINE", 0)
    monkeypatch.setattr(line_dedup, "_has", lambda filter_, positions: (positions[:, 0] >= 0))
    rows = line_dedup.with_unique_lines(documents(spark, TEXTS)).collect()
    assert [r.text or "" for r in sorted(rows, key=lambda r: r.doc_id)] == expected(TEXTS)


def test_empty_table(spark):
    assert line_dedup.with_unique_lines(documents(spark, ["x"]).limit(0)).collect() == []
