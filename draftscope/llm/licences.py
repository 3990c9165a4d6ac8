"""Finds licences by the digest of their canonical text.

A text is brought into a canonical form: lower case, without copyright
lines (or only without the statement, where a licence follows it), with one spelling of equivalent words, and with punctuation and white
space reduced to single spaces.  Its digest is then looked up among those of
known licences.  Two units are looked up: the whole document, and each of its
lines, which finds notices that stand alone in a line.

Everything is built from column expressions.  The known digests are a table
of fixed size, so the lookup is a broadcast hash join beside the scan, and
only the few matches are shuffled.

Defined results: a null, empty or unlicensed text has no ``licence`` and an
empty ``notices``.  Rows that share an id share their findings; rows without
an id have none.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.llm.licence_texts import LICENCES, NOTICES, OPENINGS, TITLES, full_texts
from draftscope.sources.tables import read_table

# Spellings that licence texts use for the same thing, after lower-casing.
EQUIVALENT = (
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("non-infringement", "noninfringement"),
    ("acknowledgement", "acknowledgment"),
    ("organisation", "organization"),
    ("http://", "https://"),
)
# Every part that can match long stretches ends at a letter or a line end, or is bounded, so that the time grows with the
# length of the text alone.
_SIGN = r"(?:copyright|\(c\)|©)[^\p{L}\p{N}_©]{0,40}(?:\(c\)|©|\d{4}|yyyy|year)"
COPYRIGHT_LINE = rf"(?md)^[^\p{{L}}\p{{N}}_\n]{{0,40}}(?:{_SIGN}[^\n]*|all rights reserved[^\p{{L}}\p{{N}}_\n]*)$"


# A copyright statement that the first words of a licence or notice follow in the same line.  A name may be wrapped
# into the next line; the Free Software Foundation's address may take more.
STATEMENT = (
    _SIGN + r"(?:[^\n]{0,300}?|[^\n]{0,100}\n[^\n.;:]{1,80}?|[^\p{L}_]{0,200}free\s+software\s+foundation[^@]{0,150}?)"
    r"\b(?<!\b(?:not|never|longer)\s)(?=(?:" + "|".join(words.replace(" ", r"\s+") for words in OPENINGS) + r")\b)"
)


def _canonical(lowered: Column) -> Column:
    text = F.regexp_replace(lowered, COPYRIGHT_LINE, "")
    for spelling, standard in EQUIVALENT:
        text = F.replace(text, F.lit(spelling), F.lit(standard))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def canonical_forms(text: Column) -> Column:
    """The canonical forms of a text, still divided into lines.

    The first lacks whole copyright lines.  If a licence begins in such a
    line, there is a second one that lacks only the copyright statement.
    """
    lowered = F.lower(text)
    rest = F.when(lowered.rlike(STATEMENT), _canonical(F.regexp_replace(lowered, STATEMENT, "")))
    return F.array_compact(F.array(_canonical(lowered), rest))


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def _whole(lines: Column) -> Column:
    words = F.trim(F.regexp_replace(lines, r"\s+", " "))
    return F.replace(words, F.lit("copyright owner"), F.lit("copyright holder"))


def known_licences(spark: SparkSession) -> DataFrame:
    """``digest``, ``licence`` and ``notice`` (whether it is a one-line notice) of all known texts.

    The digests are computed at once, so that a plan holds them instead of the texts.
    """
    known = [(k, f"{title}\n{text}", False) for k, text in LICENCES.items() for title in ("", *TITLES[k])]
    known += [(k, text, False) for k, text in full_texts()]
    known += [(k, text, True) for k, texts in NOTICES.items() for text in texts]
    digests = (
        spark.createDataFrame(known, "licence string, text string, notice boolean").coalesce(1)
        .select(F.explode(canonical_forms(F.col("text"))).alias("lines"), "licence", "notice")
        .select(_whole(F.col("lines")).alias("text"), "licence", "notice").where("text != ''")
        .select(_digest(F.col("text")).alias("digest"), "licence", "notice").distinct().collect()
    )
    rows = F.from_json(F.lit(json.dumps([r.asDict() for r in digests])), "array<struct<digest:string,licence:string,notice:boolean>>")
    return spark.range(1).select(F.inline(rows))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licence`` of the whole text and ``notices`` in its lines."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = texts.where("doc_id is not null and text is not null").select("doc_id", canonical_forms(F.col("text")).alias("forms"))
    line = F.transform(F.array_distinct(F.split(F.array_join("forms", "\n"), "\n")), lambda x: F.struct(F.lit(False).alias("whole"), _digest(F.trim(x)).alias("digest")))
    whole = F.transform("forms", lambda x: F.struct(F.lit(True).alias("whole"), _digest(_whole(x)).alias("digest")))
    units = lines.select("doc_id", F.explode(F.concat(whole, line)).alias("unit")).select("doc_id", "unit.whole", "unit.digest")
    found = (
        units.join(F.broadcast(known_licences(docs.sparkSession)), "digest")
        .groupBy("doc_id").agg(
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~F.col("whole") & F.col("notice"), F.col("licence")))).alias("notices"),
        )
    )
    return texts.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document consists of or names."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
