"""Streaming jobs that follow accounts and matches over time.

* :func:`run_play_sessions`  keeps the play sessions of every account; a late
  match can join two of them;
* :func:`run_overdue_matches`  notes when matches were first listed and first
  stored, and tells which took too long.

Rows may arrive in any order, weeks late and more than once.  Progress lies in
a checkpoint folder, and tables are written batch by batch as in
:mod:`draftscope.streaming.jobs`, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from draftscope import schemas
from draftscope.operators.heroes import PRIVATE_ACCOUNT_ID
from draftscope.operators.players import unnest_players
from draftscope.session import new_work_dir
from draftscope.sources import payloads as P
from draftscope.sources.tables import table_path
from draftscope.streaming.jobs import _run, read_batches, read_batches_with_id, read_stream, write_batch

# ---------------------------------------------------------------------------
# Play sessions

# Seconds between the end of a match and the next start within one session.
LONGEST_PAUSE = 1_800

_SESSION = "session_start bigint, session_end bigint, matches bigint"
_SESSIONS = f"account_id bigint, sessions array<struct<{_SESSION}>>"


def sessions_of(plays: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and distinct matches of every session; ``plays`` has columns match, start and end."""
    plays = plays[np.argsort(plays[:, 1], kind="stable")]
    reach = np.maximum.accumulate(plays[:, 2])
    first = np.flatnonzero(np.r_[True, plays[1:, 1] > reach[:-1] + LONGEST_PAUSE])
    last = np.r_[first[1:], len(plays)]
    return [(int(plays[a, 1]), int(reach[b - 1]), len(np.unique(plays[a:b, 0]))) for a, b in zip(first, last)]


def _with_new_plays(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds an account's new plays to those it has; gives all its sessions if there were any."""
    known = np.array(state.get[0], dtype=np.int64).reshape(-1, 3) if state.exists else np.empty((0, 3), np.int64)
    plays = np.unique(np.concatenate([known, *(b[["match_id", "start", "end"]].to_numpy(np.int64) for b in batches)]), axis=0)
    if len(plays) > len(known):
        state.update((plays.ravel().tolist(),))
        names = ("session_start", "session_end", "matches")
        yield pd.DataFrame({"account_id": [key[0]], "sessions": [[dict(zip(names, s)) for s in sessions_of(plays)]]})


def run_play_sessions(spark: SparkSession, matches_path: str, out_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Starts the session stream over landed match rows; returns the StreamingQuery.

    The state of an account is the list of its plays.  Each batch writes the
    sessions of the accounts it changed, which replace their earlier ones.
    """
    stream = read_stream(spark, matches_path, schemas.MATCHES_SCHEMA, max_files_per_trigger)
    plays = (
        unnest_players(stream, ["account_id"], ["match_id", "start_time", "duration"])
        .where(F.col("account_id").isNotNull() & (F.col("account_id") != PRIVATE_ACCOUNT_ID))
        .select("account_id", "match_id", F.col("start_time").alias("start"), (F.col("start_time") + F.col("duration")).alias("end"))
    )
    sessions = plays.groupBy("account_id").applyInPandasWithState(
        _with_new_plays, _SESSIONS, "plays array<bigint>", "update", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/sessions", batch_id)

    return _run(sessions, f"{out_dir}/_checkpoint", sink, output_mode="update", available_now=available_now)


def play_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions of every account as of the last committed batch."""
    written = read_batches_with_id(spark, f"{out_dir}/sessions", _SESSIONS)
    latest = written.groupBy("account_id").agg(F.max_by("sessions", "batch_id").alias("sessions"))
    return latest.select("account_id", F.inline("sessions"))


def stream_play_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams landed match rows into play sessions; returns the final sessions."""
    out = new_work_dir(spark, "stream_play_sessions")
    run_play_sessions(spark, table_path(tables_dir, "matches"), out).awaitTermination()
    return play_sessions(spark, out)


PLAY_SESSIONS_SQL = """
with p as (
  select distinct u.p.account_id as account_id, match_id, start_time as s, start_time + duration as e
  from matches, unnest(players) as u(p)
  where u.p.account_id is not null and u.p.account_id <> 4294967295),
o as (
  select *, max(e) over (partition by account_id order by s, e, match_id rows between unbounded preceding and 1 preceding) as reach
  from p),
n as (
  select *, count(*) filter (reach is null or s > reach + 1800)
    over (partition by account_id order by s, e, match_id rows unbounded preceding) as session from o)
select account_id, min(s), max(e), count(distinct match_id) from n group by account_id, session
"""


# ---------------------------------------------------------------------------
# Overdue matches

ALLOWED = "interval 24 hours"

_SIGHTINGS = "match_id bigint, first_listed timestamp, stored_at timestamp, latest timestamp"


def _sightings(payloads: DataFrame, matches: DataFrame, details: DataFrame) -> DataFrame:
    """When matches were listed and when stored, one row for each time; ``latest`` is the time of any row.

    Rows that say nothing about a match still tell how far time has come.
    """
    judged = P.judge(payloads)
    valid = F.col("verdict") == P.VALID
    bodies = {
        "history": F.col("_parsed_history.result.matches.match_id"),
        "sequence": F.transform(P.sequence_matches(F.col("_parsed_sequence")), lambda m: m["match_id"]),
        "details": F.array("_parsed_details.result.match_id"),
    }
    ids = F.coalesce(*[F.when(valid & (F.col("endpoint") == e), c.cast("array<bigint>")) for e, c in bodies.items()])
    seen = judged.select((F.col("endpoint") == "history").alias("listed"), F.col("fetched_at").alias("at"), F.explode_outer(ids).alias("match_id"))
    stored = matches.select(
        F.lit(False).alias("listed"), F.col("ingested_at").alias("at"), F.when(F.col("players").isNotNull(), F.col("match_id")).alias("match_id")
    ).unionByName(details.select(F.lit(False).alias("listed"), F.col("fetched_at").alias("at"), "match_id"))
    return seen.unionByName(stored).select(
        "match_id", F.when(F.col("listed"), F.col("at")).alias("first_listed"),
        F.when(~F.col("listed"), F.col("at")).alias("stored_at"), F.col("at").alias("latest"),
    )


def _earliest(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("match_id").agg(
        F.min("first_listed").alias("first_listed"), F.min("stored_at").alias("stored_at"), F.max("latest").alias("latest")
    )


def run_overdue_matches(spark: SparkSession, payloads_path: str, matches_path: str, details_path: str, out_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Starts the stream that notes when matches were listed and stored; returns the StreamingQuery.

    Earliest times merge in any order, so each batch adds its own earliest
    times to a table and no state is kept between batches.
    """
    sources = (
        (payloads_path, schemas.PAYLOADS_SCHEMA), (matches_path, schemas.MATCHES_SCHEMA), (details_path, schemas.MATCH_DETAILS_SCHEMA)
    )
    streams = [read_stream(spark, path, schema, max_files_per_trigger) for path, schema in sources]

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_earliest(batch), f"{out_dir}/sightings", batch_id)

    return _run(_sightings(*streams), f"{out_dir}/_checkpoint", sink, available_now=available_now)


def overdue_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Listed matches not stored within a day, as of the last committed batch.

    Matches whose day is not over yet, by the latest time in any row, are left out.
    """
    times = _earliest(read_batches(spark, f"{out_dir}/sightings", _SIGHTINGS))
    now = times.agg(F.max("latest").alias("now"))
    due = F.col("first_listed") + F.expr(ALLOWED)
    late = times.where(F.col("match_id").isNotNull() & F.col("first_listed").isNotNull())
    return late.crossJoin(F.broadcast(now)).where(  # a single row
        (due <= F.col("now")) & (F.col("stored_at").isNull() | (F.col("stored_at") > due))
    ).select("match_id", "first_listed", "stored_at")


def stream_overdue_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams responses and records; returns the matches that were not stored within a day of being listed."""
    out = new_work_dir(spark, "stream_overdue_matches")
    run_overdue_matches(spark, *(table_path(tables_dir, t) for t in ("match_payloads", "matches", "match_details")), out).awaitTermination()
    return overdue_matches(spark, out)
