"""Near-duplicate vectors by an epsilon grid order join.

Vectors are turned onto the principal directions of a sample and sorted by
their grid cells on the leading ones; a cell is as wide as the largest distance
of a pair. The sorted sequence is cut into blocks. Two blocks are joined only if
their cells are neighbours and their bounds are near enough to hold a pair, by
recursion on intervals that again stops where two intervals are provably too far
apart.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.components import connected_components
from patchscope.llm.shared import stored

#: The directions are fitted to about so many vectors. They decide how much
#: work is skipped, never what is found.
SAMPLE = 10_000

#: Principal directions whose grid cells decide which blocks are neighbours.
GRID = 3

#: Principal directions that vectors are sorted by and blocks have bounds on.
SORTED = 8

#: A block holds at most two to the power of so many vectors.
BLOCK_BITS = 11

#: Intervals up to this length are compared vector by vector.
LEAF = 128


def fit(frames):
    """Orthonormal directions of the sample, the one with the largest spread first.

    They are those of the most frequent dimension.
    """
    frames = list(frames)
    if frames:
        sample = pd.concat(frames, ignore_index=True)
        sample = sample[sample["vector"].map(len) == sample["vector"].map(len).mode()[0]]
        units = np.stack(sample["vector"]) / sample["norm"].to_numpy()[:, None]
        centred = units - units.mean(axis=0)
        _, vectors = np.linalg.eigh(centred.T @ centred)
        yield pd.DataFrame({"direction": list(vectors.T[::-1])})


def interval_join(a: np.ndarray, b: np.ndarray, reach: float, found, a0: int = 0, b0: int = 0) -> None:
    """Call ``found`` with each pair of intervals that may hold close vectors."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    if gap @ gap > reach * reach:
        return
    if max(len(a), len(b)) <= LEAF:
        found(a0, a0 + len(a), b0, b0 + len(b))
    elif len(a) >= len(b):
        half = len(a) // 2
        interval_join(a[:half], b, reach, found, a0, b0)
        interval_join(a[half:], b, reach, found, a0 + half, b0)
    else:
        half = len(b) // 2
        interval_join(a, b[:half], reach, found, a0, b0)
        interval_join(a, b[half:], reach, found, a0, b0 + half)


def join_blocks(a: pd.DataFrame, b: pd.DataFrame, same: bool, similarity: float) -> pd.DataFrame:
    """Links between two blocks: per vector the number of links and one group.

    ``group`` is the smallest node that a vector reaches over these links, so
    a dense block gives one row per vector and not one per pair.
    """
    x, y = np.stack(a["turned"]), np.stack(b["turned"])
    nodes = np.concatenate([a["node"], b["node"]])
    weights = np.concatenate([a["copies"], b["copies"]]).astype(np.int64)
    links, group = np.zeros(len(nodes), np.int64), nodes.copy()
    pairs = []

    def compare(a0, a1, b0, b1):
        close = np.argwhere(x[a0:a1] @ y[b0:b1].T >= similarity)
        if len(close):
            pairs.append(close + [a0, b0 + len(a)])

    # A little further than the similarity allows, for rounding.
    interval_join(x, y, np.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-6, compare)
    if not pairs:
        return pd.DataFrame({"node": [], "links": [], "group": []})
    left, right = np.concatenate(pairs).T
    if same:
        left, right = left[(keep := nodes[left] != nodes[right])], right[keep]
    np.add.at(links, left, weights[right])
    if not same:
        np.add.at(links, right, weights[left])
    while True:
        least = np.minimum(group[left], group[right])
        before = group.copy()
        np.minimum.at(group, left, least)
        np.minimum.at(group, right, least)
        if (group == before).all():
            break
    rows = links > 0
    return pd.DataFrame({"node": nodes[rows], "links": links[rows], "group": group[rows]})


def near_vectors(
    vectors: DataFrame,
    similarity: float = 0.98,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Links and groups of all vectors with a cosine of at least ``similarity``.

    Only vectors with equal labels and dimensions are compared. Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable, itself included) and ``kept`` (whether that is its
    own), one row per row of ``vectors``. Vectors that are null, zero, or hold
    null or non-finite numbers and those with a null label or id link with
    nothing. Ids must be whole numbers, unique but for repeated rows, which are
    linked to each other.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.transform(F.col(embedding), lambda x: x.cast("double") + F.lit(0.0)).alias("vector"),
        F.col(label).alias("label"),
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    compared = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & (length > 0)
    rows = rows.withColumn("compared", F.coalesce(compared, F.lit(False)))
    usable = rows.where("compared").withColumn("norm", length)
    distinct = stored(
        usable.groupBy("label", "vector", "norm").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    share = min(1.0, SAMPLE / max(1, distinct.count()))
    sample = distinct.where(F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int(share * (1 << 40))).select("vector", "norm")
    turn = np.array([row["direction"] for row in sample.repartition(1).mapInPandas(fit, "direction array<double>").collect()])
    turn = turn.T if len(turn) else np.eye(1)
    reach = float(np.sqrt(max(0.0, 2 - 2 * similarity))) + 1e-6
    cell_width = max(reach, 1e-3)

    def place(frames):
        for frame in frames:
            for width, part in frame.groupby(frame["vector"].map(len)):
                units = np.stack(part["vector"]) / part["norm"].to_numpy()[:, None]
                # Other dimensions than the sample's keep their own directions.
                turned = units @ turn if width == len(turn) else units
                lead = np.zeros((len(part), SORTED))
                lead[:, : min(SORTED, width)] = turned[:, :SORTED]
                cells = np.floor(lead / cell_width).astype(np.int32)
                part = part.assign(turned=list(turned), lead=list(lead), cells=list(cells), width=width)
                yield part[["node", "copies", "label", "width", "turned", "lead", "cells"]]

    label_type = distinct.schema["label"].dataType.simpleString()
    placed = distinct.mapInPandas(
        place,
        f"node long, copies long, label {label_type}, width int, turned array<double>, lead array<double>, cells array<int>",
    )
    # Rows are numbered in grid order; a block is a run of them within one cell.
    ordered = placed.orderBy("label", "width", "cells", "node").withColumn(
        "block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    )
    cell = F.slice("cells", 1, GRID).alias("cell")
    ordered = stored(ordered.select("node", "copies", "label", "width", cell, "block", "turned", "lead"), "placed-vectors")
    place_of = ["label", "width", "cell", "block"]
    bounds = [(F.min(F.col("lead")[at]), F.max(F.col("lead")[at])) for at in range(SORTED)]
    blocks = ordered.groupBy(*place_of).agg(
        F.array(*(low for low, _ in bounds)).alias("low"), F.array(*(high for _, high in bounds)).alias("high")
    )
    blocks = stored(blocks, "blocks")
    # Each cell meets itself and the neighbours after it in grid order.
    steps = [step for step in product((-1, 0, 1), repeat=GRID) if step >= (0,) * GRID]
    near = F.explode(F.array(*(F.array(*(F.col("cell")[at] + step[at] for at in range(GRID))) for step in steps)))
    gaps = (
        F.greatest(F.lit(0.0), F.col("low_a")[at] - F.col("high_b")[at], F.col("low_b")[at] - F.col("high_a")[at])
        for at in range(SORTED)
    )
    first = blocks.select(
        "label", "width", F.col("cell").alias("cell_a"), F.col("block").alias("a"),
        F.col("low").alias("low_a"), F.col("high").alias("high_a"), near.alias("cell_b"),
    )
    second = blocks.select(
        "label", "width", F.col("cell").alias("cell_b"), F.col("block").alias("b"),
        F.col("low").alias("low_b"), F.col("high").alias("high_b"),
    )
    pairs = (
        first.join(second, ["label", "width", "cell_b"])
        .where("cell_a <> cell_b or a <= b")
        .where(sum(gap * gap for gap in gaps) <= reach * reach)
        .withColumn("pair", F.struct("label", "width", "cell_a", "a", "cell_b", "b"))
        .withColumn("same", F.expr("cell_a = cell_b and a = b"))
    )
    pairs = stored(pairs.select("pair", "same"), "block-pairs")
    sides = pairs.select(
        "pair.label", "pair.width", F.col("pair.cell_a").alias("cell"), F.col("pair.a").alias("block"),
        "pair", "same", F.lit(0).alias("side"),
    ).union(pairs.where("not same").select("pair.label", "pair.width", "pair.cell_b", "pair.b", "pair", "same", F.lit(1)))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("node")
        block = block.iloc[np.lexsort(np.stack(block["turned"]).T[::-1])]
        a = block[block["side"] == 0]
        same = bool(block["same"].iloc[0])
        return join_blocks(a, a if same else block[block["side"] == 1], same, similarity)

    found = stored(
        ordered.join(sides, place_of)
        .select(F.xxhash64("pair").alias("pair"), "same", "side", "node", "copies", "turned")
        .groupBy("pair")
        .applyInPandas(compare, "node long, links long, group long"),
        "vector-links",
    )
    groups = connected_components(found.select("node", "group"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = usable.select("vec_id", "label", "vector").join(known, ["label", "vector"])
    alone = rows.where("not compared").select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").union(alone).select(
        "vec_id",
        F.col("n_links").cast("long").alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
