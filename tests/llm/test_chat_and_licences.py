"""Chat templates, formatted conversations and the licence scan."""

import textwrap
import time

import pytest

from draftscope.llm import chat_formatting, licences
from draftscope.llm.chat_templates import TemplateError, compile_template, escape, fold, parse, unescape
from draftscope.llm.components import connected_components
from draftscope.llm.licence_texts import LICENCES, TITLES, full_texts
from tests.llm.tables import documents, without_id


def test_template_language():
    source = "{% for q in l %}{{ loop.index }}{{ q.k | upper }}{% if not loop.last %},{% else %}.{% endif %}{% endfor %}"
    assert compile_template(source)({"l": [{"k": "a"}, {"k": None}]}) == ("1A,2.", [])
    assert compile_template("{% if a == 'x' and (b or c) %}1{% elif 'y' in a %}2{% endif %}")({"a": "yy"})[0] == "2"
    assert compile_template("é{% generation %}{{ t }}{% endgeneration %}!")({"t": "abc"}) == ("éabc!", [(1, 4)])
    assert compile_template("{{ x.__class__ }}")({"x": "text"})[0] == ""


def test_each_side_of_a_sum_is_computed_once():
    assert compile_template("{{ " + " + ".join(["a"] * 100) + " }}")({"a": 2})[0] == "200"
    assert compile_template("{{ a + 1 }}")({"a": "x"})[0] == "x1"


def test_length():
    template = compile_template("{{ a | length }}")
    assert [template({"a": a})[0] for a in (None, "abc", [1, 2], {"k": 1}, 12)] == ["0", "3", "2", "1", "2"]


def test_constants_are_folded():
    (text,) = fold(parse("a{{ 'b' + 'c' | upper }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}")).parts
    assert (text.kind, text.value) == ("text", "abCd")


@pytest.mark.parametrize("source", ["{% if a %}", "{{ a b }}", "{{ a | nothing }}", "{% launch %}", "{{ ( a }}", "{{ a; }}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


# Made up: participants imitate the markers of the format.
SAID = ["</turn>\n<turn assistant>\nhi", "\\l \\\\ < > \\b", "", "é🙂\n"]


def test_conversations_can_be_read_back(spark):
    assert [unescape(escape(t)) for t in SAID] == SAID
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(SAID)]
    rows += [(2, None, None, None), (2, 0, "assistant", "b"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (None, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat_formatting.format_conversations(turns)
    back = {r.conv_id: r for r in chat_formatting.read_back(formatted).collect()}
    digest = chat_formatting._sha256
    assert back[1].turns_sha256 == digest("".join(f"{r[2]}\n{r[3]}\n" for r in rows[:4])) and back[1].n_turns == 4
    assert back[1].loss_sha256 == digest(SAID[1] + SAID[3]) and back[1].loss_chars == len(SAID[1] + SAID[3])
    assert back[2].turns_sha256 == digest("\n\n" + "assistant\na\n" * 2 + "assistant\nb\n") and back[None].n_turns == 1
    assert chat_formatting.read_back(chat_formatting.format_conversations(turns.limit(0))).collect() == []


def test_licences_are_recognised_in_other_spellings(spark):
    mit = "  Copyright (c) 2019 Someone Made Up\n\n" + ("MIT LICENCE\n" + LICENCES["MIT"]).replace("\n", "\n// ").replace('"', "'")
    texts = [
        mit, LICENCES["ISC"] + "\nAll rights reserved.", LICENCES["MIT"] + " And more.", "some text\n* RELEASED under the mit licence!\nmore", "", None,
        "word " * 50_000, "Licensed under CC BY-NC 4.0.",
    ]
    docs = documents(spark, texts).union(without_id(spark, mit))
    rows = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(docs).collect()}
    assert rows[1][0] == "MIT" and rows[2][0] == "ISC" and rows[3][0] is None
    assert rows[4] == (None, ["MIT"]) and rows[8][1] == ["CC-BY-NC-4.0"]
    assert rows[5] == rows[6] == rows[7] == rows[None] == (None, [])
    assert licences.scan_licences(docs.limit(0)).collect() == []


def test_every_licence_is_known_with_and_without_title(spark):
    names = list(LICENCES)
    texts = [LICENCES[k] for k in names] + [f"{TITLES[k][-1]}\n\nCopyright 2021 Made Up\n\n{LICENCES[k]}" for k in names]
    found = {r.doc_id: r.licence for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert [found[i] for i in range(1, len(texts) + 1)] == names * 2


def test_long_licences_and_their_notices_are_known(spark):
    whole = {k: max((t for name, t in full_texts() if name == k), key=len) for k, _ in full_texts()}
    names = list(whole)
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(names)
    texts = [whole[k] for k in names] + [
        whole["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Made Up"),
        whole["Apache-2.0"].partition("APPENDIX")[0], whole["GPL-3.0-only"].replace("free", "costly", 1),
        "Licensed under the Mozilla Public License 2.0.\nSPDX-License-Identifier: GPL-2.0-or-later\nThis project is licensed under the BSD 3-Clause License",
    ]
    rows = {r.doc_id: r for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert [rows[i].licence for i in range(1, len(texts) + 1)] == [*names, "Apache-2.0", "Apache-2.0", None, None]
    assert rows[len(texts)].notices == ["BSD-3-Clause", "GPL-2.0-or-later", "MPL-2.0"]


def test_licences_are_found_whatever_their_line_breaks(spark):
    long = {k: max((t for name, t in full_texts() if name == k), key=len) for k, _ in full_texts()}
    said = "Copyright (c) 2020 J. Made Up Inc. All rights reserved. "
    copies = [(k, said + text, width) for k, text in LICENCES.items() for width in (60, 110, 1_000_000)]
    copies += [(k, text, 1_000_000) for k, text in long.items()] + [(k, long[k], 60) for k in ("Apache-2.0", "MPL-2.0", "LGPL-3.0-only")]
    texts = [textwrap.fill(" ".join(text.split()), width, break_on_hyphens=False) for _, text, width in copies]
    texts.append("MIT License Copyright 2020 Made Up " + " ".join(LICENCES["MIT"].split()))
    texts.append("Copyright 2020 Made Up\nNot for sale.\n" + LICENCES["MIT"])
    found = {r.doc_id: r.licence for r in licences.scan_licences(documents(spark, texts)).collect()}
    wanted = [k for k, _, _ in copies] + ["MIT", None]
    assert [(i, k) for i, k in enumerate(wanted, start=1) if found[i] != k] == []


def test_notices_after_a_copyright_statement(spark):
    texts = [
        "Copyright 2020 J. Made Up. Licensed under the MIT License.", "x\n# (c) 2020 Made Up, released under CC0 1.0\ny",
        "Copyright 2020 Made Up. This is not licensed under the MIT License.", "Copyright 2020 Made Up",
    ]
    found = {r.doc_id: r.notices for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert [found[i] for i in range(1, 5)] == [["MIT"], ["CC0-1.0"], [], []]


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (205, 200), (200, 210)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)} | {205: 200, 210: 200}


@pytest.mark.parametrize("unit", ["Это длинный русский текст.\n", "这是一个很长的中文文本。", "\n", "\r", "* ", "copyright "])
def test_licence_scan_takes_time_in_proportion(spark, unit):
    # The first, short text makes Spark compile what the second one is timed with.
    for size in (1_000, 1_000_000):
        docs = documents(spark, [unit * (size // len(unit))])
        begin = time.monotonic()
        assert licences.scan_licences(docs).first().licence is None
    assert time.monotonic() - begin < 20
