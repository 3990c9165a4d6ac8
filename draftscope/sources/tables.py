"""Readers for the landed Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``.  Readers pass the
declared schema, so that a folder with several files or an evolved layout
still yields the columns the jobs expect, and so that Spark never infers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftscope import schemas

TABLE_SCHEMAS = {
    "matches": schemas.MATCHES_SCHEMA,
    "match_details": schemas.MATCH_DETAILS_SCHEMA,
    "match_payloads": schemas.PAYLOADS_SCHEMA,
    "heroes": schemas.HEROES_SCHEMA,
    "item_catalog": schemas.ITEM_CATALOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matches")


def match_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_details")


def match_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_payloads")


def heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "heroes")


def item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_catalog")
