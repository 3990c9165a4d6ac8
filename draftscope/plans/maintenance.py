"""Table-maintenance jobs: write decoded, de-duplicated and merged tables.

Where one parse feeds two outputs (valid rows and the quarantine), the
judged payloads are persisted for the two writes and released afterwards,
so each body is parsed once.  Match tables keep whole rows, with full
player lists in body order and absent optional fields as null.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from draftscope.operators import matches as match_ops
from draftscope.sinks.writers import write_table
from draftscope.sources import payloads as P
from draftscope.sources import tables


def _judged(spark: SparkSession, tables_dir: str, endpoint: str | None):
    payloads = tables.match_payloads(spark, tables_dir)
    if endpoint:
        payloads = payloads.where(F.col("endpoint") == endpoint)
        return P.judge(payloads, (endpoint,))
    return P.judge(payloads)


def write_validated(spark: SparkSession, tables_dir: str, valid_path: str, quarantine_path: str,
                    mode: str = "append") -> None:
    """Every payload to the valid table or, with its verdict, to quarantine."""
    judged = _judged(spark, tables_dir, None).drop("_parsed_sequence", "_parsed_details", "_parsed_history")
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(judged.where(F.col("verdict") == P.VALID), valid_path, mode)
        write_table(P.rejected(judged), quarantine_path, mode)
    finally:
        judged.unpersist()


def append_sequence_pages(spark: SparkSession, tables_dir: str, match_table: str, quarantine_path: str) -> None:
    """Appends decoded sequence-page matches to a match table; rejects to quarantine."""
    judged = _judged(spark, tables_dir, "sequence").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(P.decode_sequence_pages(judged), match_table, "append")
        write_table(P.rejected(judged), quarantine_path, "append")
    finally:
        judged.unpersist()


def append_match_details(spark: SparkSession, tables_dir: str, details_table: str, quarantine_path: str) -> None:
    """Appends decoded details documents (players and upgrades) to a table; rejects to quarantine."""
    judged = _judged(spark, tables_dir, "details").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(P.decode_match_details(judged), details_table, "append")
        write_table(P.rejected(judged), quarantine_path, "append")
    finally:
        judged.unpersist()


def append_history_pages(spark: SparkSession, tables_dir: str, summaries_table: str, quarantine_path: str) -> None:
    """Appends decoded history summaries to a table; rejects to quarantine."""
    judged = _judged(spark, tables_dir, "history").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(P.decode_history_pages(judged), summaries_table, "append")
        write_table(P.rejected(judged), quarantine_path, "append")
    finally:
        judged.unpersist()


def write_current_matches(spark: SparkSession, tables_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Writes the de-duplicated match table: the latest copy of each match, whole rows."""
    write_table(match_ops.current_matches(tables.matches(spark, tables_dir)), out_path, mode)


def write_upserted_matches(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str,
                           mode: str = "errorifexists") -> None:
    """Merges decoded sequence pages into the match table and writes whole rows.

    Rejected sequence payloads go to quarantine.  Merging the written table
    with the same payloads again gives the same table.
    """
    judged = _judged(spark, tables_dir, "sequence").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = match_ops.upsert(tables.matches(spark, tables_dir), P.decode_sequence_pages(judged))
        write_table(merged, out_path, mode)
        write_table(P.rejected(judged), quarantine_path, "append")
    finally:
        judged.unpersist()
