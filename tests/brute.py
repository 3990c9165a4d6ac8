"""Plain-Python restatements of some jobs, used as brute-force versions to compare with.

They run on small collected inputs inside the tests only.
"""

from __future__ import annotations

import json
import math
import re

MATCH_FIELDS = {
    "match_id": "long", "match_seq_num": "long", "radiant_win": "bool", "duration": "int",
    "pre_game_duration": "int", "start_time": "long", "tower_status_radiant": "int",
    "tower_status_dire": "int", "barracks_status_radiant": "int", "barracks_status_dire": "int",
    "cluster": "int", "first_blood_time": "int", "lobby_type": "int", "human_players": "int",
    "leagueid": "long", "positive_votes": "int", "negative_votes": "int", "game_mode": "int",
    "flags": "int", "radiant_score": "int", "dire_score": "int",
}
COMMON_PLAYER = {
    "account_id": "long", "player_slot": "int", "hero_id": "long",
    **{f"item_{i}": "long" for i in range(6)},
    "kills": "int", "deaths": "int", "assists": "int", "leaver_status": "int", "last_hits": "int",
    "denies": "int", "gold_per_min": "int", "xp_per_min": "int", "level": "int", "gold": "int",
    "gold_spent": "int", "hero_damage": "int",
}
SEQ_OPTIONAL = {"account_id", "leaver_status", "gold", "gold_spent", "hero_damage", "tower_damage"}


class Corrupt(Exception):
    pass


def _num(v, kind):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise Corrupt()
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v) or v != math.floor(v)):
        raise Corrupt()
    lo, hi = (-(2**31), 2**31 - 1) if kind == "int" else (-(2**63), 2**63 - 1)
    if not lo <= v <= hi:
        raise Corrupt()
    return int(v)


def _check(obj, spec, optional=()):
    """Type-check then collect missing flags; returns normalised dict."""
    if not isinstance(obj, dict):
        raise Corrupt()
    out, missing = {}, False
    for k, kind in spec.items():
        v = obj.get(k)
        if kind == "bool":
            if v is not None and not isinstance(v, bool):
                raise Corrupt()
            out[k] = v
        elif isinstance(kind, tuple):
            sub_spec, sub_opt = kind
            if v is None:
                out[k] = None
            else:
                if not isinstance(v, list):
                    raise Corrupt()
                items = []
                for e in v:
                    if e is None:
                        items.append(None)
                        missing = True
                        continue
                    n, m = _check(e, sub_spec, sub_opt)
                    missing = missing or m
                    items.append(n)
                out[k] = items
        else:
            out[k] = _num(v, kind)
        if out[k] is None and k not in optional:
            missing = True
    return out, missing


def _seq_match_spec():
    player = dict(COMMON_PLAYER, tower_damage="int")
    return {"players": (player, SEQ_OPTIONAL), **MATCH_FIELDS}


def _details_spec():
    upgrade = {"ability": "int", "time": "int", "level": "int"}
    player = dict(COMMON_PLAYER, ability_upgrades=(upgrade, ()))
    return {"players": (player, ()), **MATCH_FIELDS}


def _history_spec():
    player = {"account_id": "long", "player_slot": "int", "hero_id": "long"}
    summary = {"match_id": "long", "match_seq_num": "long", "start_time": "long", "lobby_type": "int",
               "radiant_team_id": "long", "dire_team_id": "long", "players": (player, ())}
    return {"status": "int", "num_results": "int", "total_results": "int", "results_remaining": "int",
            "matches": (summary, ())}


def judge(endpoint, body):
    """``(verdict, decoded)`` of one payload; decoded is the chosen record."""
    if body is None or re.fullmatch(r"\s*", body):
        return "no_body", None
    if endpoint not in ("sequence", "details", "history"):
        return "corrupt", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "corrupt", None
    try:
        if not isinstance(doc, dict):
            raise Corrupt()
        if endpoint == "sequence":
            mspec = _seq_match_spec()
            res = doc.get("result")
            res_n, res_m = (None, True)
            if res is not None:
                res_n, res_m = _check(res, {"status": "int", "matches": (mspec, ())})
            top_n, top_m = _check(doc, {"matches": (mspec, ())}) if doc.get("matches") is not None else (None, True)
            if res is not None and res_n["status"] is not None and res_n["matches"] is not None:
                chosen, miss = res_n["matches"], res_m
            elif top_n is not None:
                chosen, miss = top_n["matches"], top_m
            else:
                return "missing_field", None
            return ("missing_field", None) if miss else ("valid", chosen)
        spec = _details_spec() if endpoint == "details" else _history_spec()
        res = doc.get("result")
        if res is None:
            return "missing_field", None
        n, miss = _check(res, spec)
        return ("missing_field", None) if miss else ("valid", n)
    except Corrupt:
        return "corrupt", None
