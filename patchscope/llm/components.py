"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of whole numbers, one row per link, in any
    direction. Returns ``node`` and ``component`` for every node that has a
    link to another node; nulls and links of a node to itself are ignored.

    Large-star and small-star steps alternate: each hangs the neighbours of a
    node under the smallest of them, so the links never grow in number and
    end as one star per component. Each round is written to the shared
    folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = stored(
        links.where(a != b)
        .select(F.greatest(a, b).cast("long").alias("high"), F.least(a, b).cast("long").alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = stars.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
        ).first()
        if state == before or not state[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        stars = stored(_small_star(_large_star(stars)), "links")


def _large_star(stars: DataFrame) -> DataFrame:
    ends = F.explode(
        F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("near")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("near")),
        )
    ).alias("end")
    both = stars.select(ends).select("end.node", "end.near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
    return (
        both.join(least, "node")
        .where("near > node")
        .select(F.col("near").alias("high"), "low")
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        stars.join(least, "high")
        .where("low <> least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
