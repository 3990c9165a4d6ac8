"""Encoders back to the API's JSON shapes, and table / file writers.

``to_json`` leaves out null values together with their keys, writes
integers as JSON integers and booleans as ``true``/``false``, so decoding
an exported object with the sequence or details schema gives back the
stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftscope import schemas
from draftscope.sources.payloads import VALID, normalise

# Keep nulls out of the JSON text whatever the session default is.
_JSON_OPTIONS = {"ignoreNullFields": "true"}


def _match_struct(players: Column) -> Column:
    return F.struct(*[F.col(c) for c in schemas.MATCH_COLUMN_NAMES], players.alias("players"))


def sequence_match_json(matches: DataFrame) -> DataFrame:
    """``(match_id, ingested_at, json)``: each row as a sequence-page match object."""
    players = F.transform("players", lambda p: F.struct(*[p[n].alias(n) for n in schemas.SEQUENCE_PLAYER_NAMES]))
    return matches.select("match_id", "ingested_at", F.to_json(_match_struct(players), _JSON_OPTIONS).alias("json"))


def details_json(details: DataFrame) -> DataFrame:
    """``(match_id, fetched_at, json)``: each row as a ``{"result": match}`` document."""

    def player(p: Column) -> Column:
        fields = [p[n].alias(n) for n in schemas.DETAILS_PLAYER_NAMES if n != "ability_upgrades"]
        upgrades = F.transform(
            p["ability_upgrades"], lambda u: F.struct(u["ability"].alias("ability"), u["time"].alias("time"), u["level"].alias("level"))
        )
        return F.struct(*fields, upgrades.alias("ability_upgrades"))

    doc = F.struct(_match_struct(F.transform("players", player)).alias("result"))
    return details.select("match_id", "fetched_at", F.to_json(doc, _JSON_OPTIONS).alias("json"))


def sequence_page_json(matches: DataFrame, status: int = 1) -> DataFrame:
    """Rows as one-match sequence pages ``{"result": {"status", "matches": [m]}}``."""
    players = F.transform("players", lambda p: F.struct(*[p[n].alias(n) for n in schemas.SEQUENCE_PLAYER_NAMES]))
    page = F.struct(F.struct(F.lit(status).alias("status"), F.array(_match_struct(players)).alias("matches")).alias("result"))
    return matches.select("match_id", "ingested_at", F.to_json(page, _JSON_OPTIONS).alias("json"))


def write_json_lines(df: DataFrame, path: str, column: str = "json", mode: str = "errorifexists") -> None:
    """Writes one JSON text per line (one file per partition)."""
    df.select(column).write.mode(mode).text(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes the rows as line-delimited JSON files."""
    df.write.mode(mode).json(path)


def write_csv_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a small, already sorted report as one CSV file with a header.

    The report is bounded (one row per hero and role), so a single writer
    task keeps the sort order without a cost that grows with the data.
    """
    df.coalesce(1).write.mode(mode).option("header", True).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Writes whole rows as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    write_table(df, path, mode="append")


def history_page_json(judged: DataFrame) -> DataFrame:
    """Valid history pages re-encoded as ``{"result": {counters..., "matches": [...]}}``.

    ``judged`` is the output of :func:`draftscope.sources.payloads.judge`
    for history payloads.  Each page is encoded from its own parsed body,
    numbers as JSON integers, so no join or shuffle is needed.
    """
    valid = judged.where((F.col("endpoint") == "history") & (F.col("verdict") == VALID))
    result = normalise(schemas.HISTORY_ENVELOPE[0].children, F.col("_parsed_history.result"))
    return valid.select("payload_id", F.to_json(F.struct(result.alias("result")), _JSON_OPTIONS).alias("json"))


def write_matchups_json(matchups: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``match_id``, ``winner_team`` and ``loser_team`` as JSON files."""
    write_json(matchups.select("match_id", "winner_team", "loser_team"), path, mode)
