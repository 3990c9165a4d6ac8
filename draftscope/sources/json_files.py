"""Readers for JSON match files and catalogue files.

* Match batch files hold one JSON object per line with a top-level
  ``matches`` array of full matches (the bare sequence-page shape).
* Catalogue files hold ``{"result": {"heroes": [...]}}`` or
  ``{"result": {"items": [...]}}``.

All readers pass a declared schema; numbers are read as doubles and then
cast, so whole numbers written as ``5.0`` or ``5E0`` load too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftscope import schemas
from draftscope.functions.expressions import unary
from draftscope.sources.payloads import normalise

_BATCH_WIRE = schemas.spark_schema(schemas.SEQUENCE_ENVELOPE, wire=True)


def scan_match_json(spark: SparkSession, path: str) -> DataFrame:
    """Match batch files as one row per batch with a normalised ``matches`` array.

    A line may hold the bare ``{"matches": [...]}`` shape or a whole page
    ``{"result": {"status": ..., "matches": [...]}}``; both give the same rows.
    """
    raw = spark.read.schema(_BATCH_WIRE).json(path)
    chosen = F.coalesce(F.col("result.matches"), F.col("matches"))
    matches = F.transform(chosen, unary(lambda m: normalise(schemas.SEQUENCE_MATCH, m)))
    return raw.select(matches.alias("matches"))


def scan_match_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Match batches stored as Parquet, one row per batch with a ``matches`` array."""
    return spark.read.parquet(path)


def unnest_matches(batches: DataFrame) -> DataFrame:
    """One row per match; null or empty batches give none."""
    flat = batches.select(F.inline("matches"))
    return flat.select(*schemas.MATCH_COLUMN_NAMES, "players")


_HERO_FIELDS = [
    T.StructField("name", T.StringType()),
    T.StructField("id", T.DoubleType()),
    T.StructField("localized_name", T.StringType()),
]
_HEROES_WIRE = T.StructType(
    [
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField("heroes", T.ArrayType(T.StructType(_HERO_FIELDS))),
                    T.StructField("status", T.DoubleType()),
                    T.StructField("count", T.DoubleType()),
                ]
            ),
        )
    ]
)

_ITEM_FIELDS = [
    T.StructField("id", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("localized_name", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("recipe", T.BooleanType()),
    T.StructField("secret_shop", T.BooleanType()),
]
_ITEMS_WIRE = T.StructType(
    [T.StructField("result", T.StructType([T.StructField("items", T.ArrayType(T.StructType(_ITEM_FIELDS)))]))]
)


def load_heroes(spark: SparkSession, path: str) -> DataFrame:
    """The hero catalogue file as ``(id, name, localized_name)`` rows."""
    raw = spark.read.schema(_HEROES_WIRE).json(path)
    heroes = raw.select(F.inline("result.heroes"))
    return heroes.select(F.col("id").try_cast("bigint").alias("id"), "name", "localized_name")


def load_items(spark: SparkSession, path: str) -> DataFrame:
    """The item catalogue file as item rows; only ``id`` is required."""
    raw = spark.read.schema(_ITEMS_WIRE).json(path)
    items = raw.select(F.inline("result.items")).where(F.col("id").isNotNull())
    return items.select(
        F.col("id").try_cast("bigint").alias("id"),
        "name",
        "localized_name",
        F.col("cost").try_cast("int").alias("cost"),
        "recipe",
        "secret_shop",
    )


def catalogue_json(catalog: DataFrame, key: str) -> DataFrame:
    """A catalogue table as one ``{"result": {<key>: [...]}}`` document.

    The catalogue is a bounded dimension (its size is checked), so
    gathering it into one document is cheap; this is the file layout
    :func:`load_heroes` and :func:`load_items` read.
    """
    entries = F.collect_list(F.struct(*[F.col(c) for c in catalog.columns]))
    return catalog.agg(F.to_json(F.struct(F.struct(entries.alias(key)).alias("result"))).alias("json"))
