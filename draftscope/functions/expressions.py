"""Column expressions used across the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from draftscope import schemas

# Player slots below this value are on the Radiant side, the rest on Dire.
DIRE_SLOT_START = 128


def unary(fn):
    """``fn`` as a one-argument lambda for Spark's higher-order functions.

    PySpark picks the lambda form by counting parameters, so a closure that
    binds extra values as default arguments must be wrapped before it is
    passed to ``transform``, ``filter`` or ``forall``.
    """

    def one(e: Column) -> Column:
        return fn(e)

    return one


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_radiant(player_slot: str | Column = "player_slot") -> Column:
    """True for Radiant slots (below 128); null when the slot is null."""
    return _col(player_slot) < F.lit(DIRE_SLOT_START)


def is_winner(radiant_win: str | Column = "radiant_win", player_slot: str | Column = "player_slot") -> Column:
    """True when the player's side won; null when either input is null."""
    return _col(radiant_win) == is_radiant(player_slot)


def rounded_percentage(part: str | Column, total: str | Column) -> Column:
    """``100 * part / total`` rounded half up to an int; null for a zero total."""
    # 100 * part and total are exact integers and division is correctly
    # rounded, so exact halves stay exact; round() then rounds half up.
    share = F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(total).cast("double"))
    return F.round(share, 0).cast("int")


def pick_share(picks: str | Column, total: str | Column) -> Column:
    """Unrounded percentage ``100 * picks / total``."""
    return F.try_divide(_col(picks).cast("double") * F.lit(100.0), _col(total).cast("double"))


def role_name(prediction: str | Column, names: Sequence[str] = tuple(schemas.ROLE_NAMES)) -> Column:
    """Name of cluster ``prediction`` from ``names``; null when out of range."""
    return F.get(F.array(*[F.lit(n) for n in names]), _col(prediction).cast("int"))


def skill_level(skill: str | Column) -> Column:
    """Label of a history skill code: 0 Any, 1 Normal, 2 High, 3 VeryHigh."""
    return F.get(F.array(*[F.lit(n) for n in schemas.SKILL_LEVELS]), _col(skill).cast("int"))


def stat_array(columns: Sequence[str] = tuple(schemas.ROLE_STATS)) -> Column:
    """The given statistics packed, in order, into an ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def all_not_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def whole_number_param(query: str | Column, name: str, kind: str = "int") -> Column:
    """Whole-number value of parameter ``name`` in a URL query string, else null; ``kind`` is int or bigint."""
    raw = F.regexp_extract(_col(query), rf"(?:^|&){name}=([^&]*)", 1)
    as_double = raw.try_cast("double")
    # Doubles hold every whole number up to 2**53.
    largest = 2147483647.0 if kind == "int" else 9007199254740992.0
    ok = (
        F.regexp_like(raw, F.lit(r"^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$"))
        & (F.abs(as_double) <= F.lit(largest))
        & ((as_double % F.lit(1.0)) == F.lit(0.0))
    )
    return F.when(ok, as_double.cast(kind))


def match_bucket(match_id: str | Column = "match_id", seed: int = 1234, buckets: int = 100) -> Column:
    """Repeatable split bucket of a match.

    The first 8 hex digits of ``md5('<seed>:<match_id>')`` read as an
    unsigned integer, modulo ``buckets``.  Depends only on the id, never on
    row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(match_id).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
