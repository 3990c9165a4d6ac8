"""Exports decode back to the stored rows; JSON files load back into tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from draftscope import schemas
from draftscope.plans import exports, teams
from draftscope.sinks import writers
from draftscope.sources import json_files, payloads, tables


def _match_struct(prefix=""):
    return F.struct(*[F.col(prefix + c) for c in schemas.MATCH_COLUMN_NAMES], F.col(prefix + "players").alias("players"))


def test_sequence_export_round_trip(spark, odd_dir, scratch):
    out = os.path.join(scratch, "seq")
    exports.write_sequence_pages(spark, odd_dir, out)
    back = spark.read.text(out).select(F.from_json("value", schemas.spark_schema(schemas.SEQUENCE_MATCH)).alias("m"))
    original = tables.matches(spark, odd_dir).select(_match_struct().alias("m"))
    decoded = back.select(_match_struct("m.").alias("m"))
    assert original.exceptAll(decoded).count() == 0 and decoded.exceptAll(original).count() == 0


def test_details_export_round_trip(spark, odd_dir, scratch):
    out = os.path.join(scratch, "det")
    exports.write_match_details(spark, odd_dir, out)
    back = spark.read.text(out).select(F.from_json("value", schemas.spark_schema(schemas.DETAILS_ENVELOPE)).alias("d"))
    original = tables.match_details(spark, odd_dir).select(_match_struct().alias("m"))
    decoded = back.select(_match_struct("d.result.").alias("m"))
    assert original.exceptAll(decoded).count() == 0 and decoded.exceptAll(original).count() == 0


def test_export_leaves_out_nulls(spark, odd_dir):
    text = exports.export_sequence_pages(spark, odd_dir).select("json").collect()
    assert all("null" not in r.json for r in text)


def test_exported_pages_validate_and_decode(spark, small_dir):
    """Complete landed rows, exported as pages, come back through the decoder."""
    m = tables.matches(spark, small_dir).where(F.col("radiant_win").isNotNull() & (F.size("players") > 0))
    complete = m.where(F.forall("players", lambda p: p["gold_per_min"].isNotNull() & p["xp_per_min"].isNotNull()))
    pages = writers.sequence_page_json(complete).select(
        F.monotonically_increasing_id().alias("payload_id"), F.lit("sequence").alias("endpoint"), F.lit("x").alias("request"),
        F.col("ingested_at").alias("fetched_at"), F.lit(200).alias("http_status"), F.col("json").alias("body"))
    decoded, rejected = payloads.ingest_sequence_pages(pages)
    assert rejected.count() == 0
    a = complete.select(_match_struct().alias("m"))
    b = decoded.select(_match_struct().alias("m"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_match_json_files(spark, small_dir, scratch):
    out = os.path.join(scratch, "batches")
    m = tables.matches(spark, small_dir)
    batches = m.groupBy((F.col("match_id") % 7).alias("b")).agg(F.collect_list(_match_struct()).alias("matches"))
    batches.select(F.to_json(F.struct("matches")).alias("j")).write.text(out)
    back = json_files.unnest_matches(json_files.scan_match_json(spark, out))
    want = m.select(*schemas.MATCH_COLUMN_NAMES, "players")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    wrapped = os.path.join(scratch, "pages")
    batches.select(F.to_json(F.struct(F.struct(F.lit(1).alias("status"), "matches").alias("result"))).alias("j")).write.text(wrapped)
    back_pages = json_files.unnest_matches(json_files.scan_match_json(spark, wrapped))
    assert back_pages.exceptAll(want).count() == 0 and want.exceptAll(back_pages).count() == 0
    pq = os.path.join(scratch, "batches_parquet")
    batches.select("matches").write.parquet(pq)
    assert json_files.unnest_matches(json_files.scan_match_parquet(spark, pq)).count() == m.count()


def test_catalogue_files(spark, small_dir, scratch):
    for name, loader, key in (("heroes", json_files.load_heroes, "heroes"), ("item_catalog", json_files.load_items, "items")):
        table = tables.read_table(spark, small_dir, name)
        out = os.path.join(scratch, name)
        json_files.catalogue_json(table, key).write.text(out)
        back = loader(spark, out)
        assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_matchups_written_as_json(spark, small_dir, scratch):
    out = os.path.join(scratch, "matchups")
    pairs = teams.team_matchups(spark, small_dir)
    writers.write_json(pairs, out)
    back = spark.read.schema(pairs.schema).json(out)
    assert back.exceptAll(pairs).count() == 0 and pairs.exceptAll(back).count() == 0


def test_history_pages_round_trip(spark, small_dir):
    judged = payloads.judge(tables.match_payloads(spark, small_dir).where("endpoint = 'history'"), ("history",))
    summaries = payloads.decode_history_pages(judged)
    encoded = writers.history_page_json(judged).select(
        "payload_id", F.lit("history").alias("endpoint"), F.lit("skill=1").alias("request"),
        F.current_timestamp().alias("fetched_at"), F.lit(200).alias("http_status"), F.col("json").alias("body"))
    again = payloads.judge(encoded, ("history",))
    assert again.where("verdict != 'valid'").count() == 0
    cols = [c for c in summaries.columns if c != "skill"]
    a = summaries.select(*cols)
    b = payloads.decode_history_pages(again).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
