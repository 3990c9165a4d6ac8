"""Validation and decoding of stored web-API responses.

A payload row holds the raw text of one response (``body``) and the
``endpoint`` it came from: ``sequence`` pages of full matches, single-match
``details`` documents, or ``history`` pages of match summaries.

Every body is parsed with a declared wire schema (numbers as doubles, so
``5``, ``5.0`` and ``5E0`` agree) and judged, first rule first:

* ``no_body``        the body is null or only white space;
* ``corrupt``        the text is not complete JSON, a value has the wrong
                     JSON type (a string, a fraction or an out-of-range number
                     where a whole number belongs), or the endpoint is not one
                     of the three;
* ``missing_field``  a required field is absent or null, at any depth;
* ``valid``          otherwise.

Unknown keys are ignored.  Any fault rejects the whole body.  The checks are
column expressions generated from :mod:`draftscope.schemas`, with
``forall`` over nested arrays, so validation runs in the JVM next to the
JSON parser and scales with the number of payloads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftscope import schemas
from draftscope.functions.expressions import unary, whole_number_param
from draftscope.schemas import ARRAY, BOOL, INT, LONG, STRUCT, Field

NO_BODY = "no_body"
CORRUPT = "corrupt"
MISSING_FIELD = "missing_field"
VALID = "valid"

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

_INT_RANGE = (-2147483648.0, 2147483647.0)
# Doubles strictly below 2**63 convert to a bigint.
_LONG_RANGE = (-9223372036854775808.0, 9223372036854775807.0)


def _number_ok(c: Column, kind: str) -> Column:
    lo, hi = _INT_RANGE if kind == INT else _LONG_RANGE
    upper = (c <= F.lit(hi)) if kind == INT else (c < F.lit(hi))
    return c.isNull() | (~F.isnan(c) & (c >= F.lit(lo)) & upper & ((c % F.lit(1.0)) == F.lit(0.0)))


def numbers_ok(fields: tuple[Field, ...] | list[Field], c: Column | None = None) -> Column:
    """True when every number under ``fields`` is whole and in range (or null)."""
    cond = F.lit(True)
    for f in fields:
        v = F.col(f.name) if c is None else c[f.name]
        if f.kind in (LONG, INT):
            cond = cond & _number_ok(v, f.kind)
        elif f.kind == STRUCT:
            cond = cond & (v.isNull() | numbers_ok(f.children, v))
        elif f.kind == ARRAY:
            cond = cond & F.coalesce(F.forall(v, unary(lambda e, ch=f.children: e.isNull() | numbers_ok(ch, e))), F.lit(True))
    return cond


def required_ok(fields: tuple[Field, ...] | list[Field], c: Column | None = None) -> Column:
    """True when every required field under ``fields`` is present and non-null.

    Optional structs and arrays that are present are checked inside too;
    null elements of an array count as missing records.
    """
    cond = F.lit(True)
    for f in fields:
        v = F.col(f.name) if c is None else c[f.name]
        if f.kind in (LONG, INT, BOOL):
            inner = F.lit(True)
        elif f.kind == STRUCT:
            inner = required_ok(f.children, v)
        else:
            inner = F.forall(v, unary(lambda e, ch=f.children: e.isNotNull() & required_ok(ch, e)))
        if f.required:
            cond = cond & v.isNotNull() & F.coalesce(inner, F.lit(False))
        else:
            cond = cond & (v.isNull() | F.coalesce(inner, F.lit(False)))
    return cond


def normalise(fields: tuple[Field, ...] | list[Field], c: Column) -> Column:
    """Struct of ``fields`` with wire doubles cast to their int / bigint kinds."""
    parts = []
    for f in fields:
        v = c[f.name]
        if f.kind == LONG:
            parts.append(v.try_cast("bigint").alias(f.name))
        elif f.kind == INT:
            parts.append(v.try_cast("int").alias(f.name))
        elif f.kind == BOOL:
            parts.append(v.alias(f.name))
        elif f.kind == STRUCT:
            parts.append(normalise(f.children, v).alias(f.name))
        else:
            parts.append(F.transform(v, unary(lambda e, ch=f.children: normalise(ch, e))).alias(f.name))
    return F.struct(*parts)


def _blank(body: Column) -> Column:
    return body.isNull() | F.regexp_like(body, F.lit(r"^\s*$"))


@dataclass(frozen=True)
class _Format:
    envelope: list[Field]

    def parse(self, body: Column) -> Column:
        """The body parsed as the middle one of three elements of a list.

        The parser stops after the first complete value, and a body can close
        the list that it stands in.  The elements around it hold the body's
        digest, which no body can contain itself: if anything but one document
        lies between them, they do not both stay in place.
        """
        document = schemas.spark_schema(self.envelope, wire=True)
        wire = T.StructType([
            T.StructField("documents", T.ArrayType(T.StructType([*document.fields, T.StructField("edge", T.StringType())]))),
            T.StructField(schemas.CORRUPT_COLUMN, T.StringType()),
        ])
        edge = F.concat(F.lit('{"edge":"'), F.md5(body), F.lit('"}'))
        return F.from_json(
            F.concat(F.lit('{"documents":['), edge, F.lit(","), body, F.lit(","), edge, F.lit("]}")), wire,
            JSON_OPTIONS | {"columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN},
        )

    def document(self, listed: Column, body: Column) -> Column:
        """The document of a parsed body; null if the body is not exactly one."""
        first, document, last = (F.get(listed["documents"], F.lit(i)) for i in range(3))
        in_place = (F.size(listed["documents"]) == 3) & (first["edge"] == last["edge"]) & (last["edge"] == F.md5(body))
        return F.when(listed[schemas.CORRUPT_COLUMN].isNull() & in_place, document)

    def corrupt(self, parsed: Column) -> Column:
        return parsed.isNull() | ~numbers_ok(self.envelope, parsed)


SEQUENCE = _Format(schemas.SEQUENCE_ENVELOPE)
DETAILS = _Format(schemas.DETAILS_ENVELOPE)
HISTORY = _Format(schemas.HISTORY_ENVELOPE)
FORMATS = {"sequence": SEQUENCE, "details": DETAILS, "history": HISTORY}

_SEQ_MATCH = schemas.SEQUENCE_MATCH


def sequence_matches(parsed: Column) -> Column:
    """The matches array a sequence body uses: under ``result`` when it has a
    status and matches, else the bare top-level array."""
    in_result = parsed["result"]["status"].isNotNull() & parsed["result"]["matches"].isNotNull()
    return F.when(in_result, parsed["result"]["matches"]).otherwise(parsed["matches"])


def _sequence_missing(parsed: Column) -> Column:
    m = sequence_matches(parsed)
    ok = m.isNotNull() & F.coalesce(F.forall(m, lambda e: e.isNotNull() & required_ok(_SEQ_MATCH, e)), F.lit(False))
    return ~ok


def _missing(endpoint: str, parsed: Column) -> Column:
    if endpoint == "sequence":
        return _sequence_missing(parsed)
    return ~required_ok(FORMATS[endpoint].envelope, parsed)


def verdict_of(endpoint: Column, body: Column, parsed: dict[str, Column]) -> Column:
    """Verdict column, given the endpoint, the body and one parse per format."""
    v = F.when(_blank(body), F.lit(NO_BODY)).when(~F.coalesce(endpoint.isin(*schemas.ENDPOINTS), F.lit(False)), F.lit(CORRUPT))
    for name, fmt in FORMATS.items():
        if name in parsed:
            p = parsed[name]
            v = v.when((endpoint == name) & fmt.corrupt(p), F.lit(CORRUPT)).when(
                (endpoint == name) & _missing(name, p), F.lit(MISSING_FIELD)
            )
    return v.otherwise(F.lit(VALID))


def judge(payloads: DataFrame, endpoints: tuple[str, ...] = schemas.ENDPOINTS, barrier: bool = True) -> DataFrame:
    """Adds ``verdict`` and the parsed body ``_parsed_<endpoint>`` for each format.

    Each body is parsed only with its own endpoint's schema.  With
    ``barrier`` the parses come out of a one-row generator: filters on the
    verdict (which reads each parse many times) then stop above the
    generator instead of being pushed below it with the parse inlined into
    every use, so each body is parsed exactly once.  Callers that never
    filter on the verdict can drop the barrier and save its copy.
    """
    endpoint, body = F.col("endpoint"), F.col("body")
    parsed_cols = [
        F.when((endpoint == name) & ~_blank(body), FORMATS[name].parse(body)).alias(f"_parsed_{name}")
        for name in endpoints
    ]
    if barrier:
        staged = payloads.select("*", F.inline(F.array(F.struct(*parsed_cols))))
    else:
        staged = payloads.select("*", *parsed_cols)
    staged = staged.withColumns({f"_parsed_{n}": FORMATS[n].document(F.col(f"_parsed_{n}"), body) for n in endpoints})
    verdict = verdict_of(endpoint, body, {n: F.col(f"_parsed_{n}") for n in endpoints})
    return staged.withColumn("verdict", verdict)


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """``(payload_id, endpoint, verdict)`` for every stored response."""
    return judge(payloads, barrier=False).select("payload_id", "endpoint", "verdict")


def rejected(judged: DataFrame) -> DataFrame:
    """Quarantine rows: the stored payload with its verdict as the reason."""
    return judged.where(F.col("verdict") != VALID).select(
        "payload_id", "endpoint", "request", "fetched_at", "http_status", "body", "verdict"
    )


def _of_endpoint(payloads: DataFrame, endpoint: str) -> DataFrame:
    return payloads.where(F.col("endpoint") == endpoint)


# ---------------------------------------------------------------------------
# Sequence pages

_PLAYER_COLUMNS = schemas.SEQUENCE_PLAYER


def _match_columns(m: Column) -> list[Column]:
    return [m[n].try_cast("bigint" if k == LONG else "int").alias(n) if k != BOOL else m[n].alias(n)
            for n, k in schemas.MATCH_COLUMNS]


def decode_sequence_pages(judged: DataFrame) -> DataFrame:
    """One typed row per match of each valid sequence body.

    Columns: ``payload_id``, ``fetched_at``, ``position`` (0-based in the
    page), the 21 match columns, ``players`` (normalised, body order, absent
    optional fields null), ``player_count`` and ``hero_ids``.
    """
    valid = judged.where((F.col("endpoint") == "sequence") & (F.col("verdict") == VALID))
    exploded = valid.select(
        "payload_id", "fetched_at", F.posexplode(sequence_matches(F.col("_parsed_sequence"))).alias("position", "m")
    )
    players = F.transform(F.col("m.players"), lambda p: normalise(_PLAYER_COLUMNS, p))
    out = exploded.select(
        "payload_id",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        *_match_columns(F.col("m")),
        players.alias("players"),
    )
    return out.withColumns(
        {"player_count": F.size("players"), "hero_ids": F.transform("players", lambda p: p["hero_id"])}
    )


SEQUENCE_ROW_COLUMNS = (
    ["payload_id", "fetched_at", "position"] + schemas.MATCH_COLUMN_NAMES + ["player_count", "hero_ids"]
)


def ingest_sequence_pages(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(matches, quarantine)`` decoded from the sequence payloads."""
    judged = judge(_of_endpoint(payloads, "sequence"), ("sequence",))
    return decode_sequence_pages(judged), rejected(judged)


# ---------------------------------------------------------------------------
# Match details

_DETAILS_MATCH = schemas.DETAILS_MATCH


def decode_match_details(judged: DataFrame) -> DataFrame:
    """One typed row per valid details body, players and upgrades in body order."""
    valid = judged.where((F.col("endpoint") == "details") & (F.col("verdict") == VALID))
    m = F.col("_parsed_details.result")
    players = F.transform(m["players"], lambda p: normalise(schemas.DETAILS_PLAYER, p))
    out = valid.select("payload_id", "fetched_at", *_match_columns(m), players.alias("players"))
    return out.withColumns(
        {"player_count": F.size("players"), "hero_ids": F.transform("players", lambda p: p["hero_id"])}
    )


DETAILS_ROW_COLUMNS = ["payload_id", "fetched_at"] + schemas.MATCH_COLUMN_NAMES + ["player_count", "hero_ids"]


def ingest_match_details(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(details, quarantine)`` decoded from the details payloads."""
    judged = judge(_of_endpoint(payloads, "details"), ("details",))
    return decode_match_details(judged), rejected(judged)


# ---------------------------------------------------------------------------
# Match history pages

_SUMMARY = schemas.HISTORY_SUMMARY


def request_skill(request: str | Column = "request") -> Column:
    """Whole-number value of the request's ``skill`` parameter, else null."""
    return whole_number_param(request, "skill")


def decode_history_pages(judged: DataFrame) -> DataFrame:
    """One row per match summary of each valid history body."""
    valid = judged.where((F.col("endpoint") == "history") & (F.col("verdict") == VALID))
    exploded = valid.select(
        "payload_id",
        "fetched_at",
        request_skill().alias("skill"),
        F.posexplode(F.col("_parsed_history.result.matches")).alias("position", "s"),
    )
    s = normalise(_SUMMARY, F.col("s"))
    return exploded.select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        "skill",
        *[s[f.name].alias(f.name) for f in _SUMMARY],
    )


def history_counters(judged: DataFrame) -> DataFrame:
    """Paging counters of each valid history body, checked against its list."""
    valid = judged.where((F.col("endpoint") == "history") & (F.col("verdict") == VALID))
    r = F.col("_parsed_history.result")
    out = valid.select(
        "payload_id",
        "fetched_at",
        request_skill().alias("skill"),
        *[r[c].try_cast("int").alias(c) for c in schemas.HISTORY_COUNTERS],
        F.size(r["matches"]).alias("listed"),
    )
    return out.withColumn("consistent", F.col("num_results") == F.col("listed"))


def ingest_history_pages(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(summaries, quarantine)`` decoded from the history payloads."""
    judged = judge(_of_endpoint(payloads, "history"), ("history",))
    return decode_history_pages(judged), rejected(judged)


def quality_report(payloads: DataFrame) -> DataFrame:
    """Payload counts, distinct bodies and fetch window per endpoint and verdict."""
    judged = judge(payloads, barrier=False)
    # Bodies run to hundreds of kilobytes; distinct bodies are counted on
    # their SHA-256 digest and length so only 36 bytes per body cross the
    # shuffle.
    body_key = F.when(F.col("body").isNotNull(), F.struct(F.sha2("body", 256), F.length("body")))
    return judged.groupBy("endpoint", "verdict").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.countDistinct(body_key).alias("distinct_bodies"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
