"""Small made-up tables for the training-data operators, odd rows included."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, text_id string"


def documents(spark, texts, langs=None):
    """Documents numbered from 1, with two columns the operators do not know."""
    rows = [
        (i, t, (langs or ["en"] * len(texts))[i - 1], None, len(t or ""), 0.5, "x") for i, t in enumerate(texts, start=1)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def without_id(spark, text):
    return spark.createDataFrame([(None, text, None, None, None, None, None)], DOCUMENTS)
