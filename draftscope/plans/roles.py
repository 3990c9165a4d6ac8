"""Hero-role queries: k-means over player statistics, reported per hero."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from draftscope.operators import clustering as ops
from draftscope.session import new_work_dir
from draftscope.sinks.writers import write_csv_report
from draftscope.sources import tables


@dataclass
class HeroRoles:
    """Role report, centres, clustered row count and the fitted clustering."""

    report: DataFrame
    centers: DataFrame
    clustered_rows: int
    clustering: ops.RoleClustering


def find_hero_roles(
    matches: DataFrame,
    heroes: DataFrame,
    winners_only: bool = False,
    scale: bool = False,
    k: int = 3,
    by_name: bool = True,
    report_csv: str | None = None,
) -> HeroRoles:
    """Clusters player rows into ``k`` roles and reports each hero's shares.

    ``by_name`` reports role names, otherwise cluster numbers.
    With ``report_csv`` the report is also written there as one CSV file
    with a header.
    """
    rows = ops.clustered_rows(matches, winners_only=winners_only)
    clustering = ops.fit_roles(rows, k=k, scale=scale)
    report = ops.role_shares(clustering, heroes, by_name=by_name)
    if report_csv:
        write_csv_report(report, report_csv)
    return HeroRoles(report, clustering.centers, clustering.clustered_rows, clustering)


def hero_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue hero's share of clustered rows per role (k = 3)."""
    return find_hero_roles(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir)).report


def hero_roles_winners_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hero roles from the statistics of winning players only."""
    return find_hero_roles(
        tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir), winners_only=True
    ).report


def hero_roles_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hero roles with each statistic divided by its standard deviation first."""
    return find_hero_roles(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir), scale=True).report


def hero_clusters_k_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters as many as catalogue heroes; each hero's share per cluster."""
    heroes = tables.heroes(spark, tables_dir)
    return find_hero_roles(tables.matches(spark, tables_dir), heroes, k=heroes.count(), by_name=False).report


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three role centres and the rows each holds."""
    rows = ops.clustered_rows(tables.matches(spark, tables_dir))
    centers = ops.fit_roles(rows).centers
    return centers.drop("cluster")


def player_role_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clustered player row with its role."""
    rows = ops.clustered_rows(tables.matches(spark, tables_dir))
    return ops.role_assignments(ops.fit_roles(rows))


def write_roles_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the role report as one CSV file with a header and reads it back."""
    path = new_work_dir(spark, "hero_roles_csv")
    find_hero_roles(tables.matches(spark, tables_dir), tables.heroes(spark, tables_dir), report_csv=path)
    return spark.read.option("header", True).schema(
        "hero_id bigint, localized_name string, predicted_role string, percentage int"
    ).csv(path)
