"""Exports of landed rows back into the API's JSON shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftscope.sinks import writers
from draftscope.sources import payloads as P
from draftscope.sources import tables


def export_sequence_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed match row as a sequence-page match object."""
    return writers.sequence_match_json(tables.matches(spark, tables_dir))


def export_match_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored match-details row as a details response document."""
    return writers.details_json(tables.match_details(spark, tables_dir))


def write_sequence_pages(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Writes the sequence-page objects as line-delimited JSON files."""
    writers.write_json_lines(export_sequence_pages(spark, tables_dir), out_dir)


def write_match_details(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Writes the details documents as line-delimited JSON files."""
    writers.write_json_lines(export_match_details(spark, tables_dir), out_dir)


def export_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three record families encoded back to API JSON, tagged by endpoint.

    Sequence-page matches and details documents come from the landed
    tables; history pages from the valid history payloads, re-encoded from
    their parsed bodies.
    """
    sequence = writers.sequence_match_json(tables.matches(spark, tables_dir)).select(
        F.lit("sequence").alias("endpoint"), F.col("match_id").alias("key"), "json"
    )
    details = writers.details_json(tables.match_details(spark, tables_dir)).select(
        F.lit("details").alias("endpoint"), F.col("match_id").alias("key"), "json"
    )
    payloads = tables.match_payloads(spark, tables_dir).where(F.col("endpoint") == "history")
    judged = P.judge(payloads, ("history",))
    history = writers.history_page_json(judged).select(
        F.lit("history").alias("endpoint"), F.col("payload_id").alias("key"), "json"
    )
    return sequence.unionByName(details).unionByName(history)
