"""Conversations as training text, with the ranges a loss should cover.

The rows of a conversation, ordered by turn, are rendered by a compiled chat
template.  The standard template marks every turn and escapes the texts, so
that nothing a participant writes can pass for a marker; ``read_back``
recovers roles, texts and the text under the loss mask from the output alone.

Defined results: null roles and texts are empty.  Rows without a turn number
come first; rows with equal turns are ordered by role, then text, and each
counts as a turn.  Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftscope.llm.chat_templates import compile_template, unescape

TEMPLATE = (
    "{% for turn in turns %}<turn {{ turn.role | escape }}>\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
TURN = re.compile(r"<turn ([^<>]*)>\n([^<>]*)</turn>\n")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss``, the code point ranges to learn from."""
    compile_template(template)  # a faulty template fails here, not in a task

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            texts, spans = [], []
            for rows in batch.column(1):
                text, loss = render({"turns": rows.as_py()})
                texts.append(text)
                spans.append([{"start": a, "end": b} for a, b in loss])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(spans, SPANS)], names=["conv_id", "formatted", "loss"]
            )

    turn = F.struct(
        F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .mapInArrow(rendered, "conv_id long, formatted string, loss array<struct<start:int,end:int>>")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and loss text of formatted conversations, as counts and digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = [(unescape(role), unescape(said)) for role, said in TURN.findall(text)]
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), _sha256(every), len(loss), _sha256(loss), len(text)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*rows))], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
