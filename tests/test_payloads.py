"""Payload validation and decoding against a plain-Python validator and hand-made bodies."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from draftscope import schemas
from draftscope.sources import payloads as P
from draftscope.sources import tables
from tests import brute


def _player(slot, hero, **extra):
    p = {"account_id": 5, "player_slot": slot, "hero_id": hero, "item_0": 1, "item_1": 0, "item_2": 0,
         "item_3": 0, "item_4": 0, "item_5": 0, "kills": 1, "deaths": 2, "assists": 3, "leaver_status": 0,
         "last_hits": 4, "denies": 5, "gold_per_min": 300, "xp_per_min": 400, "level": 10, "gold": 100,
         "gold_spent": 900, "hero_damage": 1000, "tower_damage": 50}
    p.update(extra)
    return p


def _match(match_id=2400000000, players=None, **extra):
    m = {c: 1 for c in schemas.MATCH_COLUMN_NAMES}
    m.update(match_id=match_id, radiant_win=True, players=players if players is not None else [_player(0, 1), _player(128, 2)])
    m.update(extra)
    return m


def _payloads(spark, rows):
    """Builds payload rows; the bodies are made up for the test."""
    ts = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    data = [(i, ep, "x=1", ts, 200, body) for i, (ep, body) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.PAYLOADS_SCHEMA)


def test_hand_made_bodies(spark):
    no_optional = _player(0, 1)
    for k in schemas.SEQUENCE_OPTIONAL_PLAYER_FIELDS:
        no_optional.pop(k)
    cases = [
        ("sequence", json.dumps({"result": {"status": 1, "matches": [_match(players=[no_optional, _player(128, 2)])]}}), "valid"),
        ("sequence", json.dumps({"matches": [_match()]}), "valid"),
        ("sequence", json.dumps({"result": {"status": 1, "matches": []}}), "valid"),
        ("sequence", '{"result":{"status":1,"matches":[{"match_id":2.4E9', "corrupt"),
        ("sequence", json.dumps({"matches": [_match(duration="5")]}), "corrupt"),
        ("sequence", json.dumps({"matches": [_match(duration=5.5)]}), "corrupt"),
        ("sequence", json.dumps({"matches": [_match(duration=1e12)]}), "corrupt"),
        ("sequence", json.dumps({"matches": [_match(engine=1, players=[_player(0, 1, hero_healing=3)])]}), "valid"),
        ("sequence", json.dumps({"result": {"status": 8}}), "missing_field"),
        ("sequence", json.dumps({"matches": [_match(radiant_win=None)]}), "missing_field"),
        ("sequence", json.dumps({"matches": [{k: v for k, v in _match().items() if k != "flags"}]}), "missing_field"),
        ("sequence", "   ", "no_body"),
        ("sequence", None, "no_body"),
        ("Sequence", json.dumps({"matches": []}), "corrupt"),
        ("details", json.dumps({"result": _match(players=[_player(0, 1, ability_upgrades=[])])}), "valid"),
        ("details", json.dumps({"result": _match(players=[_player(0, 1)])}), "missing_field"),
        ("details", "<html>503</html>", "corrupt"),
        ("history", json.dumps({"result": {"status": 1, "num_results": 0, "total_results": 0,
                                            "results_remaining": 0, "matches": []}}), "valid"),
    ]
    df = _payloads(spark, [(ep, body) for ep, body, _ in cases])
    got = {r.payload_id: r.verdict for r in P.validate_payloads(df).collect()}
    for i, (ep, body, want) in enumerate(cases):
        assert got[i] == want, (ep, body)
        assert brute.judge(ep, body)[0] == want


def test_number_spellings_decode_alike(spark):
    bodies = [json.dumps({"matches": [_match(match_id=v)]}) for v in (2400000000, 2400000000.0)]
    bodies.append(json.dumps({"matches": [_match()]}).replace("2400000000", "2.4E9"))
    rows, _ = P.ingest_sequence_pages(_payloads(spark, [("sequence", b) for b in bodies]))
    assert [r.match_id for r in rows.orderBy("payload_id").collect()] == [2400000000] * 3


def test_envelopes_give_same_rows(spark):
    m = _match()
    df = _payloads(spark, [("sequence", json.dumps({"result": {"status": 1, "matches": [m]}})),
                           ("sequence", json.dumps({"matches": [m]}))])
    rows, rejected = P.ingest_sequence_pages(df)
    got = [tuple(r)[2:] for r in rows.select(*P.SEQUENCE_ROW_COLUMNS).orderBy("payload_id").collect()]
    assert len(got) == 2 and got[0] == got[1]
    assert rejected.count() == 0


def test_absent_optional_fields_are_null(spark):
    p = _player(0, 1)
    del p["gold"], p["tower_damage"]
    rows, _ = P.ingest_sequence_pages(_payloads(spark, [("sequence", json.dumps({"matches": [_match(players=[p])]}))]))
    player = rows.select(F.col("players")[0].alias("p")).first().p
    assert player.gold is None and player.tower_damage is None and player.hero_id == 1


def test_quarantine_keeps_reason(spark):
    df = _payloads(spark, [("sequence", "{"), ("sequence", json.dumps({"matches": [_match()]}))])
    _, rejected = P.ingest_sequence_pages(df)
    assert [(r.payload_id, r.verdict) for r in rejected.collect()] == [(0, "corrupt")]


def test_only_one_complete_document_is_valid(spark):
    # Made-up bodies: a valid page, alone and with something around it.
    page = '{"matches": []}'
    bodies = [page, f" {page} ", f"{page} junk", page + page, f"{page}, {page}", page + "}", "{'matches': []}", "null", "[" + page + "]",
              # Bodies that close the list around them, and open it again.
              page + "]}", page + "]} any text", page + '],"x":[{}', page + '],"documents":[' + page, page + '],"documents":[{},' + page,
              page + '],"documents":[{"edge":"1"},' + page + ',{"edge":"1"}]}']
    rows = [(i, "sequence", b) for i, b in enumerate(bodies)] + [(99, None, page)]
    payloads = spark.createDataFrame(rows, "payload_id long, endpoint string, body string")
    verdicts = {r.payload_id: r.verdict for r in P.validate_payloads(payloads).collect()}
    assert verdicts == {i: "valid" if i < 2 else "corrupt" for i in verdicts}
