"""Connected components of links between numbered rows.

Alternates two steps until nothing changes: every node hands its larger
neighbours to its smallest one, then every node hands its smaller neighbours
to the smallest.  Links only ever move towards smaller ids, so chains and
hubs both shrink to stars around the smallest id of each component.  All
steps are joins and aggregates; nothing is gathered on the driver but counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftscope.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every node linked to a smaller one.

    ``links`` has two columns of ids.  A component is named by its smallest
    id; that node and nodes without links have no row.  Links with a null end
    and links of a node to itself say nothing.
    """
    checkpoint_root(links.sparkSession)  # names the shared folder before the first checkpoint
    a, b = links.columns
    stars = (
        links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component"))
        .where(f"`{a}` <> `{b}`").distinct().checkpoint()
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()


def _large_star(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("component").alias("id"), F.col("id").alias("component")))
    least = both.groupBy("id").agg(F.min("component").alias("least"))
    return (
        both.join(least, "id").where("component > id")
        .select(F.col("component").alias("id"), F.least("id", "least").alias("component")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("id").agg(F.min("component").alias("least"))
    others = links.join(least, "id").where("component > least")
    return (
        others.select(F.col("component").alias("id"), F.col("least").alias("component"))
        .unionByName(least.select("id", F.col("least").alias("component"))).distinct()
    )
