"""Record layouts of the match data, as field specifications.

A :class:`Field` tree describes each record family once.  From it we derive

* the *wire* schema used to parse JSON bodies, where every number is a
  double so that ``5``, ``5.0`` and ``5E0`` parse alike;
* the *normalised* schema of the tables, with integer and bigint columns;
* the expressions that check and convert a parsed body (see
  :mod:`draftscope.sources.payloads`).

Field order follows the order of the source records.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = "long"
INT = "int"
BOOL = "bool"
STRUCT = "struct"
ARRAY = "array"


@dataclass(frozen=True)
class Field:
    """One field of a record: a scalar, a struct or an array of structs."""

    name: str
    kind: str
    required: bool = True
    children: tuple["Field", ...] = field(default_factory=tuple)

    def optional(self) -> "Field":
        return Field(self.name, self.kind, False, self.children)


def _scalar(name: str, kind: str, required: bool = True) -> Field:
    return Field(name, kind, required)


def struct(name: str, children: list[Field], required: bool = True) -> Field:
    return Field(name, STRUCT, required, tuple(children))


def array(name: str, children: list[Field], required: bool = True) -> Field:
    return Field(name, ARRAY, required, tuple(children))


# The 21 match columns shared by sequence pages, match details and the
# landed tables, in source order, with their normalised kinds.
MATCH_COLUMNS: list[tuple[str, str]] = [
    ("match_id", LONG),
    ("match_seq_num", LONG),
    ("radiant_win", BOOL),
    ("duration", INT),
    ("pre_game_duration", INT),
    ("start_time", LONG),
    ("tower_status_radiant", INT),
    ("tower_status_dire", INT),
    ("barracks_status_radiant", INT),
    ("barracks_status_dire", INT),
    ("cluster", INT),
    ("first_blood_time", INT),
    ("lobby_type", INT),
    ("human_players", INT),
    ("leagueid", LONG),
    ("positive_votes", INT),
    ("negative_votes", INT),
    ("game_mode", INT),
    ("flags", INT),
    ("radiant_score", INT),
    ("dire_score", INT),
]
MATCH_COLUMN_NAMES = [n for n, _ in MATCH_COLUMNS]

# Player fields common to sequence pages and match details, in source order.
_PLAYER_COMMON: list[tuple[str, str]] = [
    ("account_id", LONG),
    ("player_slot", INT),
    ("hero_id", LONG),
    ("item_0", LONG),
    ("item_1", LONG),
    ("item_2", LONG),
    ("item_3", LONG),
    ("item_4", LONG),
    ("item_5", LONG),
    ("kills", INT),
    ("deaths", INT),
    ("assists", INT),
    ("leaver_status", INT),
    ("last_hits", INT),
    ("denies", INT),
    ("gold_per_min", INT),
    ("xp_per_min", INT),
    ("level", INT),
    ("gold", INT),
    ("gold_spent", INT),
    ("hero_damage", INT),
]

# Player fields a sequence page may leave out (older records).
SEQUENCE_OPTIONAL_PLAYER_FIELDS = (
    "account_id",
    "leaver_status",
    "gold",
    "gold_spent",
    "hero_damage",
    "tower_damage",
)

ITEM_SLOTS = ["item_0", "item_1", "item_2", "item_3", "item_4", "item_5"]

# The six statistics behind role clustering, in vector order.
ROLE_STATS = ["kills", "assists", "deaths", "gold_per_min", "last_hits", "xp_per_min"]


def _match_fields() -> list[Field]:
    return [_scalar(n, k) for n, k in MATCH_COLUMNS]


SEQUENCE_PLAYER = [
    _scalar(n, k, n not in SEQUENCE_OPTIONAL_PLAYER_FIELDS)
    for n, k in _PLAYER_COMMON + [("tower_damage", INT)]
]
SEQUENCE_PLAYER_NAMES = [f.name for f in SEQUENCE_PLAYER]

ABILITY_UPGRADE = [_scalar("ability", INT), _scalar("time", INT), _scalar("level", INT)]

DETAILS_PLAYER = [_scalar(n, k) for n, k in _PLAYER_COMMON] + [
    array("ability_upgrades", ABILITY_UPGRADE)
]
DETAILS_PLAYER_NAMES = [f.name for f in DETAILS_PLAYER]

# A full match as it appears on a sequence page: players first, as sent.
SEQUENCE_MATCH = [array("players", SEQUENCE_PLAYER)] + _match_fields()
DETAILS_MATCH = [array("players", DETAILS_PLAYER)] + _match_fields()

HISTORY_PLAYER = [_scalar("account_id", LONG), _scalar("player_slot", INT), _scalar("hero_id", LONG)]
HISTORY_SUMMARY = [
    _scalar("match_id", LONG),
    _scalar("match_seq_num", LONG),
    _scalar("start_time", LONG),
    _scalar("lobby_type", INT),
    _scalar("radiant_team_id", LONG),
    _scalar("dire_team_id", LONG),
    array("players", HISTORY_PLAYER),
]
HISTORY_COUNTERS = ["status", "num_results", "total_results", "results_remaining"]

# Envelopes.  A sequence page carries its matches under ``result`` (with a
# status) or, in the bare form, at the top level; both are declared and the
# validator decides which one a body uses.
SEQUENCE_ENVELOPE = [
    struct(
        "result",
        [_scalar("status", INT), array("matches", SEQUENCE_MATCH)],
        required=False,
    ),
    array("matches", SEQUENCE_MATCH, required=False),
]
DETAILS_ENVELOPE = [struct("result", DETAILS_MATCH)]
HISTORY_ENVELOPE = [
    struct(
        "result",
        [_scalar(c, INT) for c in HISTORY_COUNTERS] + [array("matches", HISTORY_SUMMARY)],
    )
]

ENDPOINTS = ("sequence", "details", "history")

CORRUPT_COLUMN = "_corrupt_record"


def _spark_type(f: Field, wire: bool) -> T.DataType:
    if f.kind == LONG:
        return T.DoubleType() if wire else T.LongType()
    if f.kind == INT:
        return T.DoubleType() if wire else T.IntegerType()
    if f.kind == BOOL:
        return T.BooleanType()
    inner = T.StructType([T.StructField(c.name, _spark_type(c, wire), True) for c in f.children])
    return inner if f.kind == STRUCT else T.ArrayType(inner, True)


def spark_schema(fields: list[Field], wire: bool = False, corrupt_column: bool = False) -> T.StructType:
    """StructType for ``fields``; ``wire`` parses numbers as doubles."""
    out = [T.StructField(f.name, _spark_type(f, wire), True) for f in fields]
    if corrupt_column:
        out.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(out)


def element_type(fields: list[Field], wire: bool = False) -> T.StructType:
    return spark_schema(fields, wire)


# Normalised layouts of the landed tables.
MATCH_PLAYER_TYPE = element_type(SEQUENCE_PLAYER)
DETAILS_PLAYER_TYPE = element_type(DETAILS_PLAYER)
HISTORY_PLAYER_TYPE = element_type(HISTORY_PLAYER)

MATCHES_SCHEMA = T.StructType(
    [T.StructField(f.name, _spark_type(f, False), True) for f in _match_fields()]
    + [
        T.StructField("players", T.ArrayType(MATCH_PLAYER_TYPE, True), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

MATCH_DETAILS_SCHEMA = T.StructType(
    [T.StructField(f.name, _spark_type(f, False), True) for f in _match_fields()]
    + [
        T.StructField("players", T.ArrayType(DETAILS_PLAYER_TYPE, True), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("request", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

HEROES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("localized_name", T.StringType(), True),
    ]
)

ITEM_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("localized_name", T.StringType(), True),
        T.StructField("cost", T.IntegerType(), True),
        T.StructField("recipe", T.BooleanType(), True),
        T.StructField("secret_shop", T.BooleanType(), True),
    ]
)

# Skill brackets of match-history requests, by code.
SKILL_LEVELS = ["Any", "Normal", "High", "VeryHigh"]

# Role names for three clusters, by ascending centre gold per minute.
ROLE_NAMES = ["support", "ganker", "carry"]
